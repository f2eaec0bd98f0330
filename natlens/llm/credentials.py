"""Secrets in text: fixed key formats, and values in a credential context that would be costly to guess.

The formats are assignments to credential names, access key ids and long
hexadecimal strings. Beyond them, a value that stands where a credential is
given ("pwd is ...", "://user:...@host") is judged by its guess cost: dynamic
programming finds the cheapest way to put the value together from common words,
dates, repeats, keyboard walks and brute-forced characters, as an attacker
would. A costly value is a real secret; a cheap one is a placeholder or prose.
"""

import re
from bisect import bisect_right
from itertools import accumulate
from math import log10

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from natlens.llm.words import steps

#: Kinds of secrets, in the order in which spans with one start are listed.
KINDS = ("assign", "access", "hex", "guess")
ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
#: Lower-case texts without any of these hold no assignment.
ASSIGN_HINTS = ("passw", "secret", "token", "api")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
NAMES = r"passphrase|passcode|password|passwort|passwd|contraseña|pwd|credentials?|private_key|access_key|client_secret|bearer|api_?key"
#: A name may have a prefix such as DB_. Before : or = the names of ASSIGN may also end a longer word. In prose, "secret"
#: and "token" are common words, so what follows them there needs a digit.
CONTEXT = re.compile(
    rf"""(?:(?<![^\W_])(?:{NAMES})|password|passwd|secret|token|api_?key)["']?\s*[:=]\s*"""
    r"""(?:"([^\s"]{6,})"|'([^\s']{6,})'|["']?([^\s"'<>,;]{6,}))"""
    rf"""|(?<![^\W_])(?:{NAMES}|(?:secret|token)(?=["']?\s+(?:(?:is|ist|es|est)\s+)?[^\s\d]*\d))["']?\s+"""
    r"""(?:(?:is|ist|es|est)\s+)?["']?([^\s"'<>,;]{6,})|://[^\s/:@]{1,256}:([^\s/@]{6,})@""",
    re.IGNORECASE)
CONTEXT_HINTS = ("passphrase", "passcode", "passw", "contraseña", "pwd", "credential", "private_key", "access_key",
                 "secret", "token", "api_key", "apikey", "bearer", "://")
#: Words of common passwords and placeholders, the most common first.
COMMON = ("password", "admin", "welcome", "login", "qwerty", "letmein", "monkey", "dragon", "master", "secret",
          "changeme", "example", "test", "user", "guest", "root", "default", "hello", "love", "iloveyou", "princess",
          "football", "baseball", "sunshine", "shadow", "superman", "batman", "summer", "winter", "spring", "autumn",
          "london", "paris", "berlin", "pass", "word", "your", "my", "the", "here", "none", "null", "true", "false",
          "required", "protected", "reset", "field", "string", "value", "token", "key", "enter", "must", "with")
WORD_COST = {word: log10(rank + 1) for rank, word in enumerate(COMMON, 1)}
KEYBOARD = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
WALKS = frozenset(line[i:i + 2] for row in KEYBOARD for line in (row, row[::-1]) for i in range(len(row) - 1))
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
LEET = str.maketrans("0134578@$", "oieastbas")


def guess_cost(value: str) -> float:
    """Decimal logarithm of the guesses that the cheapest way to compose `value` takes.

    The work is proportional to the length of the value: every pattern that can
    start at a character has a bounded length or is extended only to its full run.
    """
    low = value.lower()
    plain = low.translate(LEET)
    size = len(value)
    alphabet = (10 * any(c.isdigit() for c in value) + 26 * any(c.islower() for c in value)
                + 26 * any(c.isupper() for c in value) + 32 * any(not c.isalnum() for c in value))
    cost = [0.0] + [float("inf")] * size

    def offer(start: int, end: int, price: float) -> None:
        cost[end] = min(cost[end], cost[start] + price)

    run_end = walk_end = 0
    for start in range(size):
        offer(start, start + 1, log10(max(alphabet, 10)))
        for length in range(2, 10):
            word = low[start:start + length]
            price = WORD_COST.get(word, WORD_COST.get(plain[start:start + length]))
            if price is not None and len(word) == length:
                changed = value[start:start + length] != word or word not in WORD_COST
                offer(start, start + length, price + 0.3 + changed)
        date = DATE.match(value, start)
        if date:
            offer(start, date.end(), log10(365 * 130) if len(date[0]) > 4 else log10(130))
        if start >= run_end:
            run_end = start + 1
            while run_end < size and value[run_end] == value[start]:
                run_end += 1
            if run_end - start >= 3:
                offer(start, run_end, log10(max(alphabet, 10)) + log10(run_end - start))
        if start >= walk_end:
            walk_end = start + 1
            while walk_end < size and low[walk_end - 1:walk_end + 1] in WALKS:
                walk_end += 1
            if walk_end - start >= 3:
                offer(start, walk_end, log10(sum(map(len, KEYBOARD)) * 2 * (walk_end - start)))
    return cost[size]


def secrets(text: str, min_cost: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret, by start and then in the order of :data:`KINDS`."""
    low, found = text.lower(), []
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [("assign", *m.span()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    if any(hint in low for hint in CONTEXT_HINTS):
        # The spans so far by start, with the furthest end up to each.
        starts = sorted(a for _, a, _ in found)
        ends = list(accumulate((b for _, _, b in sorted(found, key=lambda span: span[1])), max))
        for m in CONTEXT.finditer(text):
            start, end = m.span(m.lastindex)
            if m.lastindex > 2:  # without quotes around it, a value may be followed by punctuation
                end = start + len(text[start:end].rstrip(".)!?"))
            before = bisect_right(starts, start)
            known = before > 0 and end <= ends[before - 1]
            if end - start >= 6 and not known and guess_cost(text[start:end]) >= min_cost:
                found.append(("guess", start, end))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def secrets_of(text: Column, min_cost: float = 10.0) -> Column:
    """Array of structs kind, start, end (code points, end exclusive) for the secrets in a whole text.

    `min_cost` is the decimal logarithm of the guesses from which a value in a
    credential context counts as a secret. A null text gives an empty array.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        parts = [pa.array([[{"kind": k, "start": a, "end": b} for k, a, b in secrets(text, min_cost)]
                           for text in part.to_pylist()], kind) for part in steps(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return scan(text)


def redact(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    """`text` with every stretch of overlapping spans replaced by `mark`."""
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redacted(text: Column, min_cost: float = 10.0, mark: str = "[secret]") -> Column:
    """The text with its secrets replaced by `mark`; a null text stays null."""
    @F.arrow_udf("string")
    def clean(texts: pa.Array) -> pa.Array:
        parts = [pa.array([redact(text, secrets(text, min_cost), mark) for text in part.to_pylist()], pa.string())
                 for part in steps(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.string())

    return F.when(text.isNotNull(), clean(text))
