"""Induced sorting of suffixes that keeps its queues on disk.

The suffixes of a text are sorted from a sample: those that start where the
text turns from falling to rising. Scanned in order, each suffix puts the one
that starts a byte earlier at the end of the queue of its first byte, so the
queues form a priority queue by first byte and then by order of arrival. With
each suffix goes the length that it has in common with the one before it, up
to the length of interest; the one induced from it has one byte more.
(Induced sorting after Nong, Zhang and Chan, DCC 2009; with common prefixes in
external memory after Bingmann, Fischer and Osipov, ALENEX 2013.)
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np

from quarry.llm.arrays import RunHasher, byte_symbols

#: Queued suffixes that stay in memory; what comes beyond goes to a file of the task's own, which ends with it.
IN_MEMORY = 1 << 22

Run = tuple[np.ndarray, np.ndarray]  # suffixes in order, and the common prefix of each with the one before


class Queues:
    """A queue of runs for each byte, of which the later ones lie in a temporary file."""

    def __init__(self, in_memory: int = IN_MEMORY) -> None:
        self.runs: list[list] = [[] for _ in range(256)]
        self.free, self.file = in_memory, None

    def put(self, byte: int, run: Run) -> None:
        size = len(run[0])
        if size <= self.free:
            self.free -= size
            self.runs[byte].append(run)
            return
        self.file = self.file or tempfile.TemporaryFile()
        at = self.file.seek(0, 2)
        self.file.write(run[0].astype(np.int64).tobytes() + run[1].astype(np.int16).tobytes())
        self.runs[byte].append((at, size))

    def take(self, byte: int) -> Run | None:
        """All runs queued for ``byte`` so far, as one."""
        runs, self.runs[byte] = self.runs[byte], []
        if not runs:
            return None
        out = []
        for a, b in runs:
            if isinstance(b, int):
                self.file.seek(a)
                a, b = (np.frombuffer(self.file.read(b * w), dtype=t) for w, t in ((8, np.int64), (2, np.int16)))
            else:
                self.free += len(a)
            out.append((a, b))
        return tuple(np.concatenate(x) for x in zip(*out))


class Suffixes:
    """Order of the suffixes of ``text`` by their first ``depth`` bytes."""

    def __init__(self, text: np.ndarray, depth: int, in_memory: int = IN_MEMORY) -> None:
        n = len(text)
        self.text, self.depth, self.in_memory = text, depth, in_memory
        step = np.diff(text.astype(np.int16), append=-1)
        turn = np.where(step != 0, np.arange(n), n)
        turn = np.minimum.accumulate(turn[::-1])[::-1]
        self.rises = step[turn] > 0
        self.same = np.minimum(turn - np.arange(n) + 1, depth).astype(np.int16)
        self.sample = np.flatnonzero(self.rises[1:] & ~self.rises[:-1]) + 1

    def _scan(self, order: Iterable[int], rising: bool, others: Queues, first: int | None = None) -> Iterator[tuple[int, bool, Run]]:
        """Queue, byte by byte, the suffixes that rise (or fall); ``others`` are those already sorted.

        Yields the byte, whether the run was queued here, and the run.
        """
        queues = Queues(self.in_memory)
        lowest = np.zeros(256, dtype=np.int16)
        if first is not None:
            queues.put(int(self.text[first]), (np.array([first]), np.zeros(1, dtype=np.int16)))
        for byte in order:
            last = -1
            while run := queues.take(byte):
                last = run[0][-1]
                yield byte, True, run
                self._induce(run, rising, queues, lowest)
            if run := others.take(byte):
                common = run[1].copy()
                common[0] = 0 if last < 0 else min(self.same[last], self.same[run[0][0]])
                yield byte, False, (run[0], common)
                self._induce((run[0], common), rising, queues, lowest)
            lowest[:] = 0

    def _induce(self, run: Run, rising: bool, queues: Queues, lowest: np.ndarray) -> None:
        places, common = run
        before = places - 1
        at = np.flatnonzero((places > 0) & (self.rises[before] == rising))
        bytes_ = self.text[before[at]]
        order = np.argsort(bytes_, kind="stable")
        at, bytes_ = at[order], bytes_[order]
        edges = np.flatnonzero(np.concatenate(([True], bytes_[1:] != bytes_[:-1], [True]))) if len(at) else []
        kept = lowest.copy()
        np.minimum(lowest, common.min(), out=lowest)
        for lo, hi in zip(edges, edges[1:]):
            byte, here = int(bytes_[lo]), at[lo:hi]
            cuts = np.concatenate(([0], here + 1))
            open_ = cuts[-1] < len(common)
            least = np.minimum.reduceat(common, cuts if open_ else cuts[:-1])
            lowest[byte] = least[-1] if open_ else self.depth
            least = least[: len(here)]
            least[0] = min(least[0], kept[byte])
            queues.put(byte, (before[here], np.minimum(least + 1, self.depth).astype(np.int16)))

    def _induced(self, sample: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, bool, Run]]:
        """All suffixes from the sorted sample, backwards: for each byte the rising ones, then the falling ones."""
        seeds, falling = Queues(self.in_memory), Queues(self.in_memory)
        bytes_ = self.text[sample]
        for byte in np.unique(bytes_).tolist():
            here = np.flatnonzero(bytes_ == byte)
            seeds.put(byte, (sample[here], common[here]))
        for byte, queued, run in self._scan(range(256), False, seeds, len(self.text) - 1):
            if queued:
                falling.put(byte, run)
        for byte in range(256):
            if run := falling.take(byte):
                falling.put(byte, (run[0][::-1], np.concatenate((run[1][:1] * 0, run[1][:0:-1]))))
        yield from self._scan(range(255, -1, -1), True, falling)

    def _sorted_sample(self) -> np.ndarray:
        """The sample in order: pieces between sample places are sorted and named, then sequences of names."""
        sample = self.sample
        rough = [[] for _ in range(256)]
        order = np.argsort(self.text[sample], kind="stable")
        for byte, queued, (places, _) in self._induced(sample[order], np.zeros(len(sample), dtype=np.int16)):
            if queued:
                rough[byte].append(places)
        chosen = np.zeros(len(self.text), dtype=bool)
        chosen[sample] = True
        pieces = np.concatenate([x[chosen[x]] for parts in rough for x in [np.concatenate([*parts, sample[:0]])[::-1]]])
        hasher = RunHasher()
        ends = np.minimum(np.append(sample[1:], len(self.text) - 1) + 1, len(self.text))
        content = hasher.spans(hasher.sums(byte_symbols()[self.text]), sample, ends)
        number = np.searchsorted(sample, pieces)
        content = content[number]
        rank = np.empty(len(sample), dtype=np.int64)
        rank[number] = np.cumsum(np.concatenate(([0], content[1:] != content[:-1])))
        reach = 1
        while reach < self.depth and rank.max() + 1 < len(rank):
            after = np.concatenate((rank[reach:] + 1, np.zeros(min(reach, len(rank)), dtype=np.int64)))[: len(rank)]
            rank = np.unique(rank * (len(rank) + 1) + after, return_inverse=True)[1]
            reach *= 2
        return sample[np.argsort(rank, kind="stable")]

    def _common(self, places: np.ndarray) -> np.ndarray:
        """Common prefix of each of ``places`` with the one before it, read off the text eight bytes at a time."""
        padded = np.concatenate((self.text, np.zeros(self.depth + 16, dtype=np.uint8)))
        words = np.ndarray(len(padded) - 7, dtype="<u8", buffer=padded, strides=(1,))
        out = np.zeros(len(places), dtype=np.int16)
        more = np.arange(1, len(places))
        for at in range(0, self.depth, 8):
            apart = words[places[more] + at] ^ words[places[more - 1] + at]
            low = apart & (~apart + np.uint64(1))
            out[more] = at + np.where(apart == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8)
            more = more[apart == 0]
        left = len(self.text) - np.maximum(places[1:], places[:-1])
        out[1:] = np.minimum(out[1:], np.minimum(left, self.depth))
        return out

    def repeated(self) -> np.ndarray:
        """For each place, whether the ``depth`` bytes from there also start elsewhere."""
        out = np.zeros(len(self.text), dtype=bool)
        sample = self._sorted_sample() if len(self.sample) else self.sample
        last = 0
        for _, _, (places, common) in self._induced(sample, self._common(sample)):
            before = np.concatenate(([last], places[:-1]))
            like = common >= self.depth
            out[places[like]] = out[before[like]] = True
            last = places[-1]
        return out
