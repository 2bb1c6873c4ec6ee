"""Passages that repeat themselves over and over, found once for each phrase of a shared grammar."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least so often, and has at least so many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
WORDS_AT_ONCE = 200_000
RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))

Run = tuple[int, int, int]  # start, length, period


def _pair_numbers(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each pair of neighbours, how often its pair occurs (0 between texts), and the positions by pair."""
    if not len(joined):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = symbols[:-1] * (symbols.max() + 1) + symbols[1:]
    keys[~joined] = -1
    order = np.argsort(keys, kind="stable")
    numbers = np.cumsum(np.diff(keys[order], prepend=keys[order[0]]) != 0)
    by_place = np.empty_like(order)
    by_place[order] = numbers
    return by_place, np.where(joined, np.bincount(numbers)[by_place], 0), order


def _every_other(chosen: np.ndarray) -> np.ndarray:
    """Of neighbouring chosen places, the first, the third and so on."""
    at = np.arange(len(chosen))
    begins = np.maximum.accumulate(np.where(chosen & ~np.concatenate([[False], chosen[:-1]]), at, 0)) if len(at) else at
    return np.flatnonzero(chosen & ((at - begins) % 2 == 0))


def _matching(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements are equal."""
    at, width = 0, 16
    while at < len(a):
        differ = np.flatnonzero(a[at : at + width] != b[at : at + width])
        if len(differ):
            return at + int(differ[0])
        at, width = at + width, width * 4
    return len(a)


def _longest_of_each_period(runs: list[Run]) -> list[Run]:
    """Drop the runs that lie inside another of the same period."""
    kept: list[Run] = []
    for run in sorted(runs, key=lambda r: (r[2], r[0], -r[1])):
        if not kept or kept[-1][2] != run[2] or run[0] + run[1] > kept[-1][0] + kept[-1][1]:
            kept.append(run)
    return kept


class RunFinder:
    """Finds the runs of several texts, given as word numbers one after the other.

    The texts are compressed by Re-Pair: pairs of neighbours that occur again and again become a new symbol,
    round after round, the more frequent first where two overlap. When hardly any pair repeats, neighbours
    are joined whatever their number, until each text is one symbol. Every border between two words then lies in
    the middle of one symbol, and every run crosses the middle of the smallest symbol that holds it. So runs
    are looked for around the middle of each distinct symbol, once, and handed on to the symbols made of it.
    """

    def __init__(self, words: np.ndarray, text: np.ndarray) -> None:
        self.words, self.made = words.astype(np.int64), int(words.max(initial=-1)) + 1
        self.runs: dict[int, list[Run]] = {}
        self.symbols, self.text = self.words.copy(), text
        self.starts, self.ends = np.arange(len(words)), np.arange(1, len(words) + 1)
        pairs = _pair_numbers(self.words, text[:-1] == text[1:])
        self.pairs, order = np.where(pairs[1] > 0, pairs[0], -1), pairs[2]
        #: Words from each pair to the next like it in its text, and from the one before.
        same = (self.pairs[order[:-1]] == self.pairs[order[1:]]) & (text[order[:-1]] == text[order[1:]])
        self.next, self.previous = np.full(len(order), len(words)), np.full(len(order), len(words))
        self.next[order[:-1][same]] = self.previous[order[1:][same]] = (order[1:] - order[:-1])[same]
        self._compress(pairs)

    def _compress(self, pairs: tuple[np.ndarray, np.ndarray, np.ndarray]) -> None:
        shrinking = True
        while len(self.symbols) > 1 and (joined := self.text[:-1] == self.text[1:]).any():
            if shrinking:
                number, often, _ = pairs or _pair_numbers(self.symbols, joined)
                rank = np.where(often > 1, often * len(often) + number, -1)
                padded = np.concatenate([[-1], rank, [-1]])
                places = _every_other((rank >= 0) & (rank >= padded[:-2]) & (rank >= padded[2:]))
                _, first, rule = np.unique(number[places], return_index=True, return_inverse=True)
                shrinking, pairs = len(places) * 20 > len(self.symbols), ()
            else:
                places = _every_other(joined)
                first = rule = np.arange(len(places))
            self._replace(places, first, rule)

    def _replace(self, places: np.ndarray, first: np.ndarray, rule: np.ndarray) -> None:
        """Join the symbols at ``places`` with their right neighbours; ``first`` are the places where a rule is new."""
        new = places[first]
        left, right = self.symbols[new], self.symbols[new + 1]
        self._look_around(left, right, self.starts[new], self.starts[new + 1], self.ends[new + 1])
        self.symbols[places] = self.made + rule
        self.ends[places] = self.ends[places + 1]
        self.made += len(new)
        stay = np.ones(len(self.symbols), bool)
        stay[places + 1] = False
        self.symbols, self.text, self.starts, self.ends = (a[stay] for a in (self.symbols, self.text, self.starts, self.ends))

    def _look_around(self, left: np.ndarray, right: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> None:
        """Find the runs inside new symbols: those across the middle, and those of the two parts."""
        crossing: dict[int, dict[tuple[int, int], int]] = {}
        for i, period, at in self._candidates(start, middle, end):
            words, at, found = self.words[start[i] : end[i]], at - int(start[i]), crossing.setdefault(i, {})
            if any(period % p == 0 and begin <= at and at + period + 2 <= stop for (begin, stop), p in found.items()):
                continue  # a multiple of the run's period
            stop = at + _matching(words[at : len(words) - period], words[at + period :]) + period
            begin = at - _matching(words[:at][::-1], words[period : at + period][::-1])
            if stop - begin >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found[begin, stop] = min(period, found.get((begin, stop), period))
        inside = np.array(sorted(self.runs), np.int64)
        holds = np.flatnonzero(np.isin(left, inside) | np.isin(right, inside)).tolist() if len(inside) else []
        for i in {*crossing, *holds}:
            own = [(begin, stop - begin, period) for (begin, stop), period in crossing.get(i, {}).items()]
            shift = int(middle[i] - start[i])
            moved = [(s + shift, n, p) for s, n, p in self.runs.get(int(right[i]), ())]
            if runs := _longest_of_each_period([*own, *self.runs.get(int(left[i]), ()), *moved]):
                self.runs[self.made + i] = runs

    def _candidates(self, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Symbol, period and a place, for all runs that may cross a middle: the two words there come again after the period.

        Of at least four periods, two lie on one side. There the two words at the middle come again after one.
        """
        for side, again, room in ((1, self.next, end - middle), (-1, self.previous, middle - start)):
            least, most = again[middle - 1], room // 2
            able = np.flatnonzero(least <= most)
            tries = most[able] - least[able] + 1
            symbol = np.repeat(able, tries)
            period = np.arange(len(symbol)) - np.repeat(np.cumsum(tries) - tries, tries) + least[symbol]
            pair = middle[symbol] - 1
            good = self.pairs[pair + period * side] == self.pairs[pair]
            symbol, period = symbol[good], period[good]
            for probe in range(8):  # a few words of the two periods rule out nearly all others
                at = middle[symbol] - (0 if side > 0 else 2 * period) + period * probe // 8
                good = self.words[at] == self.words[at + period]
                symbol, period = symbol[good], period[good]
            yield from zip(symbol.tolist(), period.tolist(), (middle[symbol] - 1 - (0 if side > 0 else period)).tolist())

    def by_text(self) -> dict[int, list[Run]]:
        """The runs of each text that has any, by start, then period."""
        found = ((t, self.runs.get(s)) for t, s in zip(self.text.tolist(), self.symbols.tolist()))
        return {t: sorted(runs, key=lambda r: (r[0], r[2])) for t, runs in found if runs}


def _collapse(texts: pa.Array) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and the texts with one period left of each."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    flat, sizes = words.flatten(), pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    sizes[pc.equal(pc.list_element(words, 0), "").to_numpy(zero_copy_only=False)] = 0  # a text without words
    flat = flat.filter(pc.not_equal(flat, ""))
    numbers = flat.dictionary_encode().indices.to_numpy()
    begins, keep, runs = np.concatenate([[0], np.cumsum(sizes)]), np.ones(len(flat), bool), [[]] * len(texts)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(begins, begins[first] + WORDS_AT_ONCE, "right")) - 1)
        part = slice(begins[first], begins[last])
        for text, found in RunFinder(numbers[part], np.repeat(np.arange(first, last), sizes[first:last])).by_text().items():
            runs[text] = [{"start": s, "length": n, "period": p} for s, n, p in found]
            for s, n, p in found:
                keep[begins[text] + s + p : begins[text] + s + n] = False
        first = last
    kept = np.concatenate([[0], np.cumsum(keep)])[begins]
    left = pa.LargeListArray.from_arrays(kept, flat.filter(pa.array(keep)))
    return pa.array(runs, RUNS), pc.binary_join(left, " ")


def collapse_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find the runs of every text, and the text that is left when each run keeps only its first period.

    A run is a stretch of words that repeats its first words, the period, at least four times in all, and has
    six words or more. Its period is the smallest, and no neighbouring word goes on with it. Words are what
    stands between ASCII white space.

    Returns a row for each row: ``doc_id``, ``runs`` (start, length and period in words, by start) and
    ``collapsed``, the words left, one space between them. NULL and empty texts have no runs and an empty
    ``collapsed``. Texts are worked on in batches of whole documents, so a long one only needs room for itself.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = _collapse(batch.column("text"))
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "runs": runs, "collapsed": collapsed.cast(batch.column("text").type)})

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(work, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
