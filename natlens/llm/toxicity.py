"""Toxicity by a weighted lexicon that one Aho-Corasick automaton matches in folded text.

Folding lower-cases a text and undoes disguises: letters of other scripts that
look like Latin ones, compatibility forms such as full-width letters, and digits
or signs that stand for letters inside a word. A term matches from the start of
a word on, so a stem also finds its inflections. A hit inside an exception
phrase does not count. The hits' weights are summed, divided by the text's
length in words, and turned into a chance by a logistic curve.

The lexicon starts from common insults. Stems that set labelled toxic texts
apart from clean ones are learned on top, in any language, and every term's
weight is the log ratio of its rates in toxic and in clean words.
"""

import re
import unicodedata
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from natlens.llm.words import split_words, steps

#: Insults that count as toxic before any label is seen.
INSULTS = ("bastard", "bitch", "clown", "cretin", "disgusting", "dumbass", "fuck", "idiot", "imbecile", "loser",
           "moron", "pathetic", "scum", "shit", "stupid", "trash", "worthless")
#: Phrases in which those words are harmless.
EXCEPTIONS = ("circus clown", "clown fish", "clownfish", "pathetic fallacy", "trash bag", "trash bin", "trash can",
              "trash collection", "sore loser")
#: Cyrillic and Greek letters that look like the Latin letter below them.
LOOKALIKES = str.maketrans("абвгеорсухіјѕԁкмтнαβεικνορτυχ",
                           "a6breopcyxijsdkmthabeiknoptux")
#: Signs that stand for a letter inside a word.
SUBSTITUTES = str.maketrans("0134578@$", "oieastbas")
DISGUISED = re.compile(r"(?<=[^\W\d_])[0-9@$]+(?=[^\W\d_])|(?<!\w)[0-9@$]+(?=[^\W\d_])|(?<=[^\W\d_]{2})[0-9]+\b")
SIGNS = re.compile("[0-9@$]")
OTHER_FORMS = re.compile("[Ͱ-ԯ -⃿℀-⅏ﬀ-ﬆ！-～\U0001d400-\U0001d7ff]")
#: Lengths of the word beginnings tried as stems, and the least log ratio of rates that a learned one needs.
STEMS, MIN_WEIGHT = range(3, 10), 2.0


class Model(NamedTuple):
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    slope: float
    offset: float


def fold(text: str) -> str:
    """Lower case, without look-alike letters, compatibility forms and signs in place of letters."""
    if not text.isascii() and OTHER_FORMS.search(text):
        text = unicodedata.normalize("NFKC", text).lower().translate(LOOKALIKES)
    text = text.lower()
    return DISGUISED.sub(lambda found: found[0].translate(SUBSTITUTES), text) if SIGNS.search(text) else text


def automaton(terms: list[str], exceptions: tuple[str, ...]) -> ahocorasick.Automaton:
    """Matches terms, each with its number, and exception phrases, all with the number -1; with their lengths."""
    found = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        found.add_word(term, (len(term), number))
    for phrase in exceptions:
        found.add_word(phrase, (len(phrase), -1))
    found.make_automaton()
    return found


def hits(folded: str, terms: ahocorasick.Automaton) -> list[int]:
    """Numbers of the terms that begin a word outside exception phrases; the longest one where several begin."""
    found, spared = {}, []
    for end, (length, number) in terms.iter(folded) if len(terms) else ():
        start = end + 1 - length
        if not start or not folded[start - 1].isalpha():
            if number < 0:
                spared.append((start, end))
            else:
                found[start] = number
    # Phrases by start, with the furthest end up to each.
    starts, ends = sorted(a for a, _ in spared), list(accumulate((b for _, b in sorted(spared)), max))
    before = [bisect_right(starts, start) for start in found]
    return [number for (start, number), i in zip(found.items(), before) if not i or ends[i - 1] < start]


def density(texts: list[str], model: Model, terms: ahocorasick.Automaton) -> np.ndarray:
    """Weight of each text's hits per word; 20 words are added to each text, so one hit in a few words is not all."""
    weights = list(model.weights.values())
    return np.array([sum(weights[number] for number in hits(fold(text), terms)) / (20 + len(text) / 6)
                     for text in texts], float)


def _learn_stems(folded: list[str], toxic: np.ndarray, explained: np.ndarray) -> list[str]:
    """Word beginnings that occur in far more toxic texts than the clean texts let expect.

    Taken greedily by Poisson likelihood ratio over the toxic texts that fewer
    than two stems explain so far; of equally good stems the longest is taken.
    A stem must be better than chance would make the best of all candidates.
    """
    # Words are split and numbered in small steps, which keeps the Spark driver's memory low.
    known: dict[str, int] = {}
    words_of = []
    for part in steps(pa.array(folded, pa.string()), 1 << 18):
        words = split_words(part)
        ids = np.fromiter((known.setdefault(word, len(known)) for word in words.distinct.to_pylist()), np.int32, len(words.distinct))
        words_of += [np.unique(ids[words.ids[start:end]]) for start, end in zip(words.starts, words.starts[1:])]
    plain = [re.sub(r"^\W+", "", word) for word in known]
    del known
    in_toxic = np.zeros(len(plain), bool)
    for text in np.flatnonzero(toxic).tolist():
        in_toxic[words_of[text]] = True
    number: dict[str, int] = {}
    for place in np.flatnonzero(in_toxic).tolist():
        for size in STEMS:
            if size <= len(plain[place]):
                number.setdefault(plain[place][:size], len(number))
    names, width = list(number), max(1, len(number))
    explained, learned = np.where(explained, 2, 0), []
    # Texts with each stem: clean ones, and toxic ones that are not explained yet.
    clean, seen = np.zeros(width, np.int64), np.zeros(width, np.int64)
    toxic_texts, stems = np.flatnonzero(toxic), []
    for text, own_words in enumerate(words_of):
        own = {number.get(plain[i][:size]) for i in own_words.tolist() for size in STEMS
               if size <= len(plain[i])} - {None}
        own = np.fromiter(own, np.int32, len(own))
        if toxic[text]:
            stems.append(own)
            seen[own] += explained[text] < 2
        else:
            clean[own] += 1
    starts = np.cumsum([0, *map(len, stems)])
    stems = np.concatenate(stems)
    length = np.array([len(name) for name in names] or [0])
    free = np.ones(width, bool)
    while len(names):
        expected = clean * (toxic & (explained < 2)).sum() / (~toxic).sum() + 0.5
        gain = np.where(free & (seen > expected), seen * np.log(np.maximum(seen, 1) / expected) - seen + expected, 0)
        best = int(np.lexsort((length, gain))[-1])
        if gain[best] < np.log(width / 0.05):
            break
        learned.append(names[best])
        for row in (np.searchsorted(starts, np.flatnonzero(stems == best), side="right") - 1).tolist():
            explained[toxic_texts[row]] += 1
            if explained[toxic_texts[row]] == 2:
                seen[stems[starts[row]:starts[row + 1]]] -= 1
        free &= [not (name.startswith(names[best]) or names[best].startswith(name)) for name in names]
    return learned


def learn_toxicity(sample: pa.Table, insults: tuple[str, ...] = INSULTS,
                   exceptions: tuple[str, ...] = EXCEPTIONS) -> Model:
    """Fit on a table of text and label (1: toxic, 0: clean); repeated texts count once.

    Without labels of both kinds the insults alone decide.
    """
    rows = sorted(set(zip(sample["text"].to_pylist(), sample["label"].to_pylist())))
    toxic = np.array([label == 1 for _, label in rows], bool)
    if toxic.all() or not toxic.any():
        return Model(dict.fromkeys(insults, 5.0), exceptions, 100.0, 0.02)
    folded = [fold(text) for text, _ in rows]
    terms = list(insults)
    known = automaton(terms, exceptions)
    terms += [stem for stem in _learn_stems(folded, toxic, np.array([bool(hits(text, known)) for text in folded]))
              if not stem.startswith(insults)]
    known = automaton(terms, exceptions)
    found = [hits(text, known) for text in folded]
    size = np.array([len(text) / 6 for text in folded])
    rates = [(np.bincount([n for i in np.flatnonzero(side) for n in found[i]], minlength=len(terms)) + 0.5)
             / (size[side].sum() + 1) for side in (toxic, ~toxic)]
    weights = np.clip(np.log(rates[0] / rates[1]), 0.1, 6)
    weights[np.bincount([n for x in found for n in x], minlength=len(terms)) == 0] = 5.0
    weights[len(insults):][weights[len(insults):] < MIN_WEIGHT] = 0
    model = Model({term: float(weight) for term, weight in zip(terms, weights) if weight}, exceptions, 1.0, 0.0)
    value = np.array([weights[np.array(x, int)].sum() for x in found]) / (20 + size)
    # The curve's middle is the cut with the fewest wrong shares of either side; the widest gap among equals.
    cuts = np.unique(value)
    cuts, gap = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    missed = np.searchsorted(np.sort(value[toxic]), cuts) / toxic.sum()
    wrong = 1 - np.searchsorted(np.sort(value[~toxic]), cuts) / (~toxic).sum()
    if not len(cuts):
        return model._replace(slope=100.0, offset=0.02)
    best = np.lexsort((gap, -(missed + 2 * wrong)))[-1]
    return model._replace(slope=float(8 / cuts[best]), offset=float(cuts[best] * 0.9))


def toxicity_of(text: Column, model: Model) -> Column:
    """Chance (0 to 1) that a text is toxic. A null text is scored like an empty one."""
    built: list[ahocorasick.Automaton] = []

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        if not built:
            built.append(automaton(list(model.weights), model.exceptions))
        found = np.concatenate([density(part.to_pylist(), model, built[0]) for part in steps(texts)] or [np.zeros(0)])
        return pa.array(1 / (1 + np.exp(-np.clip(model.slope * (found - model.offset), -50, 50))))

    return judge(text)
