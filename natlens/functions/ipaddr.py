"""IP address columns: decoding of the mixed stored forms, canonical integers.

Addresses are stored as up to 16 raw bytes in several forms: 4-byte binary,
8-byte big-endian integer, decimal integer text, dotted text, 16-byte IPv6 and
junk. :func:`ip_decode` turns the raw bytes into text by the length-first rule
the operational services use, so results match what their consumers see:

* 4 bytes: the bytes as an unsigned 32-bit big-endian integer, dotted;
* 8 bytes: an unsigned 64-bit big-endian integer, dotted from its low 32 bits;
* anything else: the bytes as text; if that text is one or more ASCII digits
  with value <= 2**64 - 1 it is read as an integer and dotted from its low
  32 bits, otherwise it is returned unchanged. Bytes that are not valid
  UTF-8 text (16-byte IPv6 binary, junk) are shown as ``0x`` + lower-case hex
  so that the text is printable and says what was stored.

Because the rule goes by length first, 8-character dotted text such as
``10.0.0.5`` reads as a 64-bit integer (``46.48.46.53``) and 4-character digit
text reads as bytes. :func:`ip_form` classifies rows so such rows can be found.

Everything here is a native Column expression: it stays inside whole-stage
codegen, no Python runs per row.
"""

import ipaddress

from pyspark.sql import Column
from pyspark.sql import functions as F

UINT64_MAX_TEXT = "18446744073709551615"

# One IPv4 octet, 0-255, without leading zeros.
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])"
DOTTED_QUAD_RE = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ip_from_int(n) -> Column:
    """Dotted decimal text of the low 32 bits of integer column `n`."""
    n = _col(n)
    return F.concat_ws(".", *[F.shiftright(n, s).bitwiseAND(255).cast("string") for s in (24, 16, 8, 0)])


def _stripped(text: Column) -> Column:
    return F.ltrim(text, F.lit("0"))


def _digits_value_fits(text: Column) -> Column:
    """True when `text` is ASCII digits whose value fits an unsigned 64-bit integer."""
    stripped = _stripped(text)
    return text.rlike(r"\A[0-9]+\z") & (
        (F.length(stripped) < 20) | ((F.length(stripped) == 20) & (stripped <= F.lit(UINT64_MAX_TEXT)))
    )


def _digits_low32(text: Column) -> Column:
    """Low 32 bits of a digit string of at most 20 significant digits, in 64-bit arithmetic.

    The number is split as high * 10^9 + low (11 and 9 digits); then
    (high mod 2^32) * 10^9 + low stays below 2^63 and has the same low 32 bits.
    """
    padded = F.lpad(_stripped(text), 20, "0")
    high = F.substring(padded, 1, 11).try_cast("bigint")
    low = F.substring(padded, 12, 9).try_cast("bigint")
    return F.pmod(F.pmod(high, F.lit(4294967296)) * F.lit(1000000000) + low, F.lit(4294967296))


def _bytes_low32(raw: Column) -> Column:
    """Unsigned value of the last four bytes (the low 32 bits of a 4- or 8-byte integer)."""
    return F.conv(F.hex(F.substring(raw, -4, 4)), 16, 10).cast("bigint")


def ip_decode(raw, null_as_empty: bool = True, mode: str = "standard") -> Column:
    """Decode raw address bytes to text by the length-first rule (see module doc).

    A null raw value gives '' (as the services show it) unless
    `null_as_empty` is False, in which case it stays null. The integer forms
    are reduced to one 32-bit value first and formatted once, which keeps the
    generated code small enough for the JVM to compile.

    ``mode="safe"`` reads an 8-byte value as a binary integer only when its
    top four bytes are zero (as every stored IPv4 integer has them); other
    8-byte values, such as the text ``10.0.0.5``, are decoded as text.
    """
    if mode not in ("standard", "safe"):
        raise ValueError("mode must be 'standard' or 'safe'")
    raw = _col(raw)
    text = raw.cast("string")
    binary = F.length(raw) == 4
    if mode == "safe":
        binary = binary | ((F.length(raw) == 8) & (F.substring(raw, 1, 4) == F.lit(bytes(4))))
    else:
        binary = binary | (F.length(raw) == 8)
    as_int = (F.when(binary, _bytes_low32(raw))
              .when(_digits_value_fits(text), _digits_low32(text)))
    # transform() over a one-element array binds the integer to a lambda
    # variable, so it is computed once instead of once per octet.
    dotted = F.element_at(F.transform(F.array(as_int), lambda n: F.when(n.isNotNull(), ip_from_int(n))), 1)
    decoded = F.coalesce(dotted, F.when(F.is_valid_utf8(text), text)
                         .otherwise(F.concat(F.lit("0x"), F.lower(F.hex(raw)))))
    return F.coalesce(decoded, F.lit("")) if null_as_empty else decoded


def ip_to_int(text) -> Column:
    """Canonical integer of a dotted-quad IPv4 text; null for anything else.

    Exactly four decimal parts 0-255, no leading zeros, no blanks.
    """
    def from_parts(t):
        parts = F.split(t, r"\.")
        value = sum(parts.getItem(i).cast("bigint") * (1 << (8 * (3 - i))) for i in range(4))
        return F.when(t.rlike(DOTTED_QUAD_RE), value)

    # Bind the input to a lambda variable so a computed input (e.g. a decoded
    # address) is evaluated once, not once per use.
    return F.element_at(F.transform(F.array(_col(text)), from_parts), 1)


def ip_is_v4(text) -> Column:
    """True when `text` is a dotted-quad IPv4 address (four parts 0-255, no leading zeros)."""
    return _col(text).rlike(DOTTED_QUAD_RE)


def ip_form(raw) -> Column:
    """Storage form of raw address bytes: null, bin4, bin8, int_text, dotted or other."""
    raw = _col(raw)
    text = raw.cast("string")
    return (
        F.when(raw.isNull(), F.lit("null"))
        .when(F.length(raw) == 4, F.lit("bin4"))
        .when(F.length(raw) == 8, F.lit("bin8"))
        .when(_digits_value_fits(text), F.lit("int_text"))
        .when(text.rlike(DOTTED_QUAD_RE), F.lit("dotted"))
        .otherwise(F.lit("other"))
    )


def ip_ambiguous(raw) -> Column:
    """True for 4- or 8-byte values made only of ASCII digits and dots: text the decoder reads as binary."""
    raw = _col(raw)
    return F.length(raw).isin(4, 8) & raw.cast("string").rlike(r"\A[0-9.]+\z")


def check_ip_parameter(ip: str) -> bool:
    """Validate an address parameter on the driver, before any data is read.

    Accepts IPv4 (no leading zeros) and IPv6 without a zone. Returns True for
    IPv4, False for IPv6 (which can match no stored IPv4 mapping); raises
    ValueError for anything else.
    """
    if not isinstance(ip, str) or "%" in ip or ip != ip.strip():
        raise ValueError(f"invalid IP address: {ip!r}")
    try:
        parsed = ipaddress.ip_address(ip)
    except ValueError as exc:
        raise ValueError(f"invalid IP address: {ip!r}") from exc
    return parsed.version == 4
