"""Restoring disguised words with a noisy-channel model.

A disguised word is a lattice: each sign may stand for a letter it looks like or for
nothing, a run of one letter for fewer of it, and a mark or gap between letters for
nothing or for the end of a word. Viterbi decoding finds the reading that is most probable
under a character language model and the cost of each disguise. Words are decoded, each
distinct one once, if they mix letters with signs, digits or inner marks, hold a letter
three times in a row, or double most of their letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldledger.llm.common import byte_view

#: What signs and digits can stand for.
LOOKS_LIKE = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
              "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l"}
ORDER = 4
LONGEST = 256
_SYMBOLS = 27  # a to z, and 0 for everything else

_SIGNS = "".join(map(re.escape, LOOKS_LIKE))
_LETTER = r"[^\W\d_]"
_SIGN = rf"(?:{_LETTER}|[{_SIGNS}])"
_MARK = r"[.\-_*/~]"
_ENDING = re.compile(r"(?:([^\w\s])\1{2,}|[.,;:!?\"')\]}*_~-])+$")
_OPENING = re.compile(r"^[\"'(\[{*_~.,;:-]+")
_LONG_RUN = re.compile(rf"({_LETTER})\1\1")
_RUN = re.compile(rf"({_LETTER})\1*")
#: Letters and look-alikes, with single marks between them.
_DISGUISED = re.compile(rf"(?=.*{_LETTER}){_SIGN}+(?:{_MARK}{_SIGN}+)*")
#: Single letters kept apart by white space.
_SPACED = re.compile(rf"(?<![^\s\"'(\[])(?:{_SIGN}\s{{1,8}}){{2,}}{_SIGN}(?![^\s.,;:!?\"')\]])")


def _mostly_doubled(word: str) -> bool:
    runs = [len(run[0]) for run in _RUN.finditer(word)]
    return sum(n > 1 for n in runs) > len(runs) / 2 and len(runs) > 1


def character_counts(texts: DataFrame) -> np.ndarray:
    """How often each run of four letters occurs in all texts; word borders count as a letter."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = np.zeros(256, np.int64)
        code[97:123] = np.arange(1, 27)
        total = np.zeros(_SYMBOLS ** ORDER, np.int64)
        for batch in batches:
            data, at = byte_view(pc.utf8_lower(pc.fill_null(batch.column("text"), "")))
            data = data[at[0]:at[-1]]
            for start in range(0, len(data), 1 << 20):
                run = code[data[start:start + (1 << 20) + ORDER - 1]]
                window = len(run) - ORDER + 1
                if window > 0:
                    key = sum(run[i:i + window] * _SYMBOLS ** (ORDER - 1 - i) for i in range(ORDER))
                    total += np.bincount(key, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"run": pa.array(seen), "n": pa.array(total[seen])})

    rows = texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).collect()
    found = np.zeros(_SYMBOLS ** ORDER)
    found[[r["run"] for r in rows]] = [r["n"] for r in rows]
    return found.reshape((_SYMBOLS,) * ORDER)


class Restorer:
    """Reads disguised words under a character model of order four."""

    def __init__(self, counts: np.ndarray) -> None:
        smooth = np.full(_SYMBOLS, 1 / _SYMBOLS)
        for order in range(1, ORDER + 1):  # each order falls back on the one below
            own = counts.sum(axis=tuple(range(ORDER - order))) if order < ORDER else counts
            smooth = (own + 2 * smooth) / (own.sum(axis=-1, keepdims=True) + 2)
        self._cost = -np.log(smooth)

    @staticmethod
    def lattice(word: str) -> list[list[tuple[str, float]]]:
        """For each sign, run of a letter or gap, its readings and their costs."""
        steps: list[list[tuple[str, float]]] = []
        gaps = [len(gap) for gap in re.findall(r"\s+", word)]
        for run in re.finditer(r"\s+|(\S)\1*", word):
            sign, n = run[1], len(run[0])
            if sign is None:  # a wider gap than the others ends a word
                steps.append([(" ", 0.0)] if n > min(gaps) else [("", 0.0), (" ", 3.0)])
            elif sign in LOOKS_LIKE:
                steps += [[(letter, 1.0) for letter in LOOKS_LIKE[sign]] + [("", 9.0)]] * n
            elif sign.isalpha():
                own = [(sign * n, 0.0 if n < 3 else 8.0)]
                steps.append(own + [(sign * k, 1.5 if n == 2 else 0.5) for k in (1, 2) if k < n])
            else:
                steps.append([("", 0.5), (" ", 0.5)])
        return steps

    def cost(self, text: str, state: tuple[int, int, int] = (0, 0, 0)) -> tuple[float, tuple[int, int, int]]:
        """How improbable the next letters are after a state, and the state after them."""
        total = 0.0
        for letter in text:
            code = ord(letter) - 96 if "a" <= letter <= "z" else 0
            total += self._cost[state][code]
            state = (state[1], state[2], code)
        return total, state

    def restore(self, word: str) -> str:
        """The most probable reading of one lower-case word; several words if it holds several.

        What is longer than any word is read in pieces, so that the work grows with its length only.
        """
        if len(word) > LONGEST:
            return "".join(self.restore(word[at:at + LONGEST]) for at in range(0, len(word), LONGEST))
        best: dict[tuple[int, int, int], tuple[float, str]] = {(0, 0, 0): (0.0, "")}
        for readings in [*self.lattice(word), [("\0", 0.0)]]:
            after: dict[tuple[int, int, int], tuple[float, str]] = {}
            for state, (cost, text) in best.items():
                for letters, price in readings:
                    own, now = self.cost(letters, state)
                    own += cost + price
                    if now not in after or own < after[now][0]:
                        after[now] = (own, text + letters)
            best = after
        return min(best.values())[1].rstrip("\0")


class WordReader:
    """Turns texts into their words, with disguised ones restored; remembers recent readings."""

    MOST_REMEMBERED = 1 << 18

    def __init__(self, restorer: Restorer) -> None:
        self._restorer = restorer
        self._known: dict[str, list[str]] = {}

    def _read(self, token: str) -> list[str]:
        word = token if token.isalpha() else _OPENING.sub("", _ENDING.sub("", token))
        if _LONG_RUN.search(word) or _mostly_doubled(word) or not word.isalpha() and _DISGUISED.fullmatch(word):
            return self._restorer.restore(word).split()
        return [word]

    def words(self, text: str) -> list[str]:
        if len(self._known) > self.MOST_REMEMBERED:
            self._known.clear()
        text = text.lower()
        tokens = text.split()
        for token in set(tokens):
            if token not in self._known:
                self._known[token] = self._read(token)
        found = [word for token in tokens for word in self._known[token]]
        for run in _SPACED.finditer(text):
            found += self._restorer.restore(run[0]).split()
        return found
