"""Language of documents, word by word."""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from clickstar.llm.words import PUNCTUATION, Words, blocks, by_blocks, mix

#: Different labelled texts of each language that a model is fitted on, about; all of a language that has far fewer.
FITTED_PER_LANGUAGE = 500
#: Log-probability that is lost when the language changes between two words.
SWITCH_PENALTY = 20.0
#: Words of one text whose scores are turned into Python numbers together.
WORDS_AT_ONCE = 10_000

#: First code point of each range of letters, and the script it belongs to.
SCRIPT_RANGES = (
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0900, "Devanagari"), (0x0980, "Indic"), (0x0E00, "Thai"), (0x0E80, "Lao"),
    (0x0F00, "Tibetan"), (0x1000, "Burmese"), (0x10A0, "Georgian"), (0x1100, "Hangul"), (0x1200, "Ethiopic"),
    (0x1780, "Khmer"), (0x1E00, "Latin"), (0x1F00, "Greek"), (0x2000, "Common"), (0x2C60, "Latin"),
    (0x2E80, "Han"), (0x3040, "Kana"), (0x3100, "Han"), (0xAC00, "Hangul"), (0xD7B0, "Han"), (0xFE70, "Arabic"),
    (0xFF00, "Common"), (0x20000, "Han"), (0x30000, "Common"))
_SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})
_RANGE_STARTS = np.array([start for start, _ in SCRIPT_RANGES])
_RANGE_SCRIPTS = np.array([_SCRIPTS.index(name) for _, name in SCRIPT_RANGES])

_FOUND = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("spans", pa.list_(pa.struct([
    ("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())])))])
_FEATURES = 1 << 17
_WIDTHS = (2, 3)
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


def _scripts(words: Words) -> np.ndarray:
    """Script of each word's first character."""
    head = [words.data[np.minimum(words.start + i, len(words.data) - 1)].astype(np.int64) for i in range(4)]
    code = np.select(
        [head[0] < 0x80, head[0] < 0xE0, head[0] < 0xF0],
        [head[0], (head[0] & 31) << 6 | head[1] & 63, (head[0] & 15) << 12 | (head[1] & 63) << 6 | head[2] & 63],
        (head[0] & 7) << 18 | (head[1] & 63) << 12 | (head[2] & 63) << 6 | head[3] & 63)
    return _RANGE_SCRIPTS[np.searchsorted(_RANGE_STARTS, code, side="right") - 1]


def _letter_groups(words: Words, width: int) -> np.ndarray:
    """A feature number for the ``width`` bytes that end at each byte of the data, edges of words included."""
    padded = np.zeros(len(words.data) + width, np.uint64)
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start] += 1
    inside[words.end] -= 1
    padded[width - 1:-1] = np.where(np.cumsum(inside[:-1]) > 0, words.data, 0)
    code = np.full(len(padded) - width + 1, width, np.uint64)
    for i in range(width):
        code = code << np.uint64(8) | padded[i:i + len(code)]
    return (mix(code) & np.uint64(_FEATURES - 1)).astype(np.int64)


@dataclass
class LanguageModel:
    """Scores of letter groups by language, and the languages written in each script."""

    languages: list[str]
    weights: np.ndarray  #: (languages, features), log-probabilities less their mean
    written_in: np.ndarray  #: (scripts, languages)
    usual: int  #: most frequent language, for texts that say nothing

    def word_scores(self, words: Words) -> np.ndarray:
        """Log-likelihood of each word in each language; impossible where its script rules a language out."""
        scores = np.zeros((len(words.start), len(self.languages)), np.float32)
        if len(scores):
            groups = [_letter_groups(words, width) for width in _WIDTHS]
            sums = np.zeros(len(words.data) + 2)
            for i, weights in enumerate(self.weights):
                # Each word's groups run from its first byte to the gap behind it.
                np.cumsum(sum(weights[g] for g in groups), out=sums[1:], dtype=np.float64)
                scores[:, i] = sums[words.end + 1] - sums[words.start]
            allowed = self.written_in[_scripts(words)]
            scores[~allowed & allowed.any(axis=1, keepdims=True)] = -1e4
            # A word without letters says nothing.
            digits = np.concatenate([[0], np.cumsum(_DIGIT[words.data])])
            scores[digits[words.end] - digits[words.start] == words.end - words.start] = 0
        return scores

    def _settled(self, scores: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each text's best language as a whole, and whether no change of language can pay.

        That is so if no run of words speaks for another language by half the penalty.
        """
        so_far = np.zeros((len(scores) + 1, len(self.languages)))
        np.cumsum(scores, axis=0, dtype=np.float64, out=so_far[1:])
        top = (so_far[first[1:]] - so_far[first[:-1]]).argmax(axis=1)
        text = np.repeat(np.arange(len(top)), np.diff(first))
        gain = np.cumsum(scores - scores[np.arange(len(scores)), top[text]][:, None], axis=0, dtype=np.float64)
        before = np.concatenate([np.zeros((1, len(self.languages))), gain])[:-1]
        # Lowered text by text, so that the lowest point so far is always one of the same text.
        lowered = text[:, None] * (np.ptp(before) + 1.0 if len(before) else 0.0)
        most = gain - lowered - np.minimum.accumulate(before - lowered, axis=0)
        restless = np.zeros(len(top), bool)
        restless[text[(most > SWITCH_PENALTY / 2).any(axis=1)]] = True
        return top.astype(np.int8), ~restless

    def paths(self, words: Words) -> np.ndarray:
        """The language of each word on its text's best path."""
        scores = self.word_scores(words)
        top, settled = self._settled(scores, words.first)
        path = np.repeat(top, np.diff(words.first))
        for i in np.flatnonzero(~settled).tolist():
            own = slice(words.first[i], words.first[i + 1])
            path[own] = _best_path(scores[own])
        return path


def _best_path(scores: np.ndarray) -> np.ndarray:
    """Viterbi over the words of one text: the language of each."""
    best, past = [0.0] * scores.shape[1], array("d")
    for start in range(0, len(scores), WORDS_AT_ONCE):
        for word in scores[start:start + WORDS_AT_ONCE].tolist():
            past.extend(best)
            change = max(best) - SWITCH_PENALTY
            best = [(b if b >= change else change) + s for b, s in zip(best, word)]
    before = np.frombuffer(past).reshape(scores.shape)  # best scores ahead of each word
    changed = before < before.max(axis=1, keepdims=True) - SWITCH_PENALTY
    path, end, now = np.empty(len(scores), np.int8), len(scores), best.index(max(best))
    while end:  # from the last span to the first: each begins where its language was changed to
        starts = np.flatnonzero(changed[:end, now])
        start = int(starts[-1]) if len(starts) else 0
        path[start:end] = now
        end, now = start, int(before[start].argmax())
    return path


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                  per_language: int = FITTED_PER_LANGUAGE) -> LanguageModel:
    """Fit a model on about ``per_language`` different texts of every language in the table.

    Those with the lowest hashes are taken, so the choice covers the whole table and depends neither
    on its order nor on its files, and a rare language is learned as well as a frequent one.
    Rows without text or language are not used. Other columns are not read. Fewer than
    128 languages fit into a model. Without any labelled row the model knows no language.
    """
    labelled = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()).select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    hashed = F.xxhash64("text")
    known = sorted(labelled.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n"), F.approx_count_distinct(hashed).alias("texts"), F.min(hashed).alias("lowest")).collect())
    languages = [r.lang for r in known]
    if not languages:
        return LanguageModel([], np.zeros((0, _FEATURES), np.float32), np.zeros((len(_SCRIPTS), 0), bool), 0)
    # Hashes are spread evenly over 64 bits; the lowest one keeps every language in.
    highest = [max(r.lowest, min((1 << 63) - 1, (per_language << 64) // max(1, r.texts) - (1 << 63))) for r in known]
    limits = F.create_map(*(F.lit(x) for pair in zip(languages, highest) for x in pair))
    rows = labelled.where(hashed <= limits[F.col("lang")]).distinct().collect()
    counts = {width: np.full((len(languages), _FEATURES), 0.1) for width in _WIDTHS}
    scripts = np.zeros((len(_SCRIPTS), len(languages)))
    for i, lang in enumerate(languages):
        column = pa.array([r.text for r in rows if r.lang == lang])
        for part in blocks(column):
            words = Words.of(column[part], PUNCTUATION, lower=True)
            if not len(words.start):
                continue
            inside = np.zeros(len(words.data) + 2, np.int64)
            np.add.at(inside, words.start, 1)
            np.add.at(inside, words.end + 1, -1)
            inside = np.cumsum(inside)[:-1] > 0
            for width in _WIDTHS:
                counts[width][i] += np.bincount(_letter_groups(words, width)[inside], minlength=_FEATURES)
            scripts[:, i] += np.bincount(_scripts(words), minlength=len(_SCRIPTS))
    logs = sum(np.log(c / c.sum(axis=1, keepdims=True)) for c in counts.values())
    return LanguageModel(languages, (logs - logs.mean(axis=0)).astype(np.float32),
                         scripts > 0.01 * scripts.sum(axis=0),
                         int(np.argmax([r.n for r in known])))


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def language_spans(model: LanguageModel, text: Column) -> Column:
    """Language of a text and of the parts it is mixed from.

    Each word is scored in the languages that its script allows, by its groups of two and
    three bytes. The best path through a text's words pays a penalty for each change of
    language, which leaves long spans in one language.

    A struct: lang (of most letters; ``und`` if a text is null or has no letter, null if the model
    knows no language), score
    (its share of the letters), spans (lang, first word, number of words, in order).
    """
    def predict(column: pa.Array) -> pa.Array:
        if not model.languages:
            return pa.array([(None if _has_letter(t) else "und", 0.0, []) for t in column.to_pylist()], _FOUND)
        words = Words.of(column, PUNCTUATION, lower=True)
        path, size, found = model.paths(words), words.end - words.start, []
        new = np.flatnonzero(np.concatenate([[True], path[1:] != path[:-1]])) if len(path) else []
        new = np.union1d(new, words.first[:-1][np.diff(words.first) > 0]).astype(np.int64)
        length = np.diff(np.append(new, len(path)))
        at = np.searchsorted(new, words.first)
        for i, (a, b) in enumerate(zip(words.first, words.first[1:])):
            if not _has_letter(column[i].as_py()):
                found.append(("und", 0.0, []))
            elif a == b:
                found.append((model.languages[model.usual], 0.0, []))
            else:
                share = np.bincount(path[a:b], size[a:b], len(model.languages))
                found.append((model.languages[int(share.argmax())], float(share.max() / share.sum()),
                              [(model.languages[path[s]], int(s - a), int(n))
                               for s, n in zip(new[at[i]:at[i + 1]], length[at[i]:at[i + 1]])]))
        return pa.array(found, _FOUND)

    def predictions(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield by_blocks(texts, predict, _FOUND)

    # Not deterministic by name only: a filter on the result then doesn't run it twice.
    return F.arrow_udf(predictions, from_arrow_type(_FOUND)).asNondeterministic()(text)
