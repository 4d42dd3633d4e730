"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

The words that a batch of texts adds lie one after another in flat arrays of symbols. Every
round looks up all neighbouring pairs, takes the best one of each word and merges it wherever
it stands in that word, leftmost first; then the arrays are compacted. Words without a pair
are done. Only the model's file is read with the sentencepiece library.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "▁"
WORDS_AT_ONCE = 1 << 18
CACHED_WORDS = 1 << 19
LONGEST_CACHED = 64
NO_PAIR = np.iinfo(np.int32).max


class PieceModel:
    """A byte-pair model: symbols below ``size`` are piece ids, others ``size`` plus a code point."""

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        library = SentencePieceProcessor(model_proto=content)
        self.size = library.get_piece_size()
        self.end_id, self.unknown_id = library.eos_id(), library.unk_id()
        ids = range(self.size)
        pieces = [library.id_to_piece(i) for i in ids]
        special = [library.is_byte(i) or library.is_control(i) or library.is_unknown(i) for i in ids]
        known = {p: i for i, p in enumerate(pieces) if not special[i]}
        self.byte_ids = np.array([library.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        self.has_bytes = all(library.is_byte(int(i)) for i in self.byte_ids)

        self.of_character = np.arange(self.size, self.size + 0x110000, dtype=np.int32)
        for piece, i in known.items():
            if len(piece) == 1:
                self.of_character[ord(piece)] = i
        # Better pieces have lower ranks; pieces of one score share a rank.
        scores = np.array([library.get_score(i) for i in ids], np.float32)
        self.rank = np.unique(-scores, return_inverse=True)[1].astype(np.int32)
        merges = sorted((self._symbol(p[:cut], known) << 32 | self._symbol(p[cut:], known), i) for p, i in known.items()
                        for cut in range(1, len(p)) if min(self._symbol(p[:cut], known), self._symbol(p[cut:], known)) >= 0)
        self.pairs, self.merged = (np.array(column) for column in zip(*merges))
        # A piece is hasty if it may at once become part of an equally good or better one.
        self.hasty = np.zeros(self.size, bool)
        for half in (self.pairs >> 32, self.pairs & 0xFFFFFFFF):
            piece = half < self.size
            self.hasty[half[piece]] |= self.rank[self.merged[piece]] <= self.rank[half[piece]]

        self.reach = 3 * max(map(len, known))

        # No piece goes on after a word, so words are encoded on their own. Where pieces of blanks
        # come last and are equally good, long runs of blanks fill the longest one from the left.
        joins = any(re.search(f"[^{BLANK}]{BLANK}", p) for p in known)
        blanks = {len(p): i for p, i in known.items() if not p.strip(BLANK)}
        longest = max(blanks, default=0)
        worst = self.rank[list(known.values())].max()
        fills = longest > 1 and all(self.rank[i] == worst for i in blanks.values()) and \
            self.merge([BLANK * 2 * longest])[0].tolist() == 2 * [blanks[longest]]
        long_run = f"{BLANK}{{{longest}}}(?={BLANK})|" if fills else ""
        self.word = re.compile("(?s).+" if joins else f"{long_run}{BLANK}*[^{BLANK}]+|{BLANK}+")
        self.surface = [b"" if library.is_control(i) else " ⁇ ".encode() if library.is_unknown(i)
                        else bytes([int(pieces[i][3:5], 16)]) if library.is_byte(i) else pieces[i].replace(BLANK, " ").encode() for i in ids]
        self.opens = np.array([p.startswith(BLANK) and not s for p, s in zip(pieces, special)])
        self.cache: dict[str, bytes] = {}

    def _symbol(self, text: str, known: dict[str, int]) -> int:
        return known.get(text, self.size + ord(text) if len(text) == 1 else -1)

    def _joined(self, left: np.ndarray, right: np.ndarray, same_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces that ``left`` and ``right`` symbols form, and their ranks."""
        pairs = left.astype(np.int64) << 32 | right
        place = np.minimum(np.searchsorted(self.pairs, pairs), self.pairs.size - 1)
        piece = self.merged[place]
        return piece, np.where(same_word & (self.pairs[place] == pairs), self.rank[piece], NO_PAIR)

    def _with_next(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        after = np.minimum(at + 1, symbols.size - 1)
        return self._joined(symbols[at], symbols[after], (word[at] == word[after]) & (after > at))

    def _goes_on(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray, piece: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """Whether each piece made ``at`` would at once become part of one that is no worse."""
        hasty = self.hasty[piece[at]]
        here = at[hasty]
        made = np.zeros(symbols.size + 2, bool)
        made[at] = True
        before, after = np.maximum(here - 1, 0), np.minimum(here + 2, symbols.size - 1)
        left = np.where(made[here - 2], piece[here - 2], symbols[before])
        ranks = [self._joined(left, piece[here], (word[before] == word[here]) & (before < here))[1],
                 self._joined(piece[here], symbols[after], (word[after] == word[here]) & (after == here + 2))[1]]
        hasty[hasty] = np.minimum(*ranks) <= rank[here]
        return hasty

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all ``words`` (none empty) once no pair remains, and how many each word has.

        A long word is looked at in stretches of ``reach`` symbols. A pair merges if it is the
        best of its own and the two neighbouring stretches: pieces are too short for anything
        further away to get there first.
        """
        symbols = self.of_character[np.frombuffer("".join(words).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(words), dtype=np.int32), np.fromiter(map(len, words), np.int64, len(words)))
        piece, rank = self._with_next(symbols, word, np.arange(symbols.size))
        done = []
        while symbols.size:
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            sizes = np.diff(starts, append=word.size)
            stretches = -(-sizes // self.reach)
            first = np.cumsum(stretches) - stretches
            inside = np.arange(stretches.sum()) - np.repeat(first, stretches)
            cuts = np.repeat(starts, stretches) + inside * self.reach
            best = np.minimum.reduceat(rank, cuts)
            before = np.where(inside > 0, np.roll(best, 1), NO_PAIR)
            after = np.where(np.roll(inside, -1) > 0, np.roll(best, -1), NO_PAIR)
            around = np.minimum(best, np.minimum(before, after))
            open_ = np.repeat(np.minimum.reduceat(best, first) < NO_PAIR, sizes)
            done.append((word[~open_], symbols[~open_]))

            stretch = np.repeat(np.arange(cuts.size), np.diff(cuts, append=word.size))
            at = np.flatnonzero(open_ & (rank < NO_PAIR) & (rank == around[stretch]))
            # Of pairs that overlap, every other one merges, from the leftmost on.
            opens = np.diff(at, prepend=-2) != 1
            run = np.cumsum(opens) - 1
            head = at[opens]
            whole = (head == 0) | (rank[head - 1] != rank[head])  # no part of the run waits further left
            at = at[((at - head[run]) % 2 == 0) & whole[run]]
            # Where a piece goes on merging at once, the others of its stretch wait for the leftmost.
            own = stretch[at]
            waits = np.bincount(own, self._goes_on(symbols, word, at, piece, rank), cuts.size) > 0
            waits |= np.roll(waits, 1) & (inside > 0)
            at = at[~waits[own] | (np.diff(own, prepend=-1) != 0) & (before[own] > rank[at])]

            symbols[at] = piece[at]
            open_[at + 1] = False
            changed = np.zeros(symbols.size, bool)
            changed[at] = True
            changed = changed[open_]
            changed[:-1] |= changed[1:]
            symbols, word, piece, rank = symbols[open_], word[open_], piece[open_], rank[open_]
            near = np.flatnonzero(changed)
            if near.size:
                piece[near], rank[near] = self._with_next(symbols, word, near)
        word, symbols = (np.concatenate(column) for column in zip(*done))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        """Remember the little-endian 32-bit ids of ``words``.

        Characters that no piece covers become their bytes, or the unknown id.
        """
        symbols, counts = self.merge(words)
        strange = symbols >= self.size
        if strange.any():
            texts = [chr(s - self.size).encode() for s in symbols[strange].tolist()]
            if not self.has_bytes:
                texts = [b"\0" for _ in texts]
            width = np.ones(symbols.size, np.int64)
            width[strange] = [len(t) for t in texts]
            word = np.repeat(np.arange(len(words)), counts)
            counts = np.bincount(word, width, len(words)).astype(np.int64)
            spread = np.repeat(strange, width)
            symbols = np.repeat(symbols, width)
            symbols[spread] = self.byte_ids[np.frombuffer(b"".join(texts), np.uint8)] if self.has_bytes else self.unknown_id
        flat = symbols.astype("<i4").tobytes()
        ends = (4 * np.cumsum(counts)).tolist()
        self.cache.update(zip(words, [flat[s:e] for s, e in zip([0, *ends], ends)]))

    def _word_lists(self, texts: Iterable[str | None]) -> Iterator[tuple[int, list[str]]]:
        for i, text in enumerate(texts):
            if not text:
                continue
            text = BLANK + text.replace(" ", BLANK)
            if len(text) <= WORDS_AT_ONCE:
                yield i, self.word.findall(text)
                continue
            words = (m[0] for m in self.word.finditer(text))
            while part := list(islice(words, WORDS_AT_ONCE)):
                yield i, part

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of every text as little-endian 32-bit numbers, without an end id."""
        out: list[list[bytes]] = [[] for _ in texts]
        lists = self._word_lists(texts)
        while part := list(self._some(lists)):
            if len(self.cache) > CACHED_WORDS:
                self.cache.clear()
            new = list(set().union(*(words for _, words in part)).difference(self.cache))
            if new:
                self._learn(new)
            for i, words in part:
                out[i].append(b"".join(map(self.cache.__getitem__, words)))
            for word in new:
                if len(word) > LONGEST_CACHED:
                    del self.cache[word]
        return [b"".join(parts) for parts in out]

    @staticmethod
    def _some(lists: Iterator[tuple[int, list[str]]]) -> Iterator[tuple[int, list[str]]]:
        """Lists from ``lists`` until they hold ``WORDS_AT_ONCE`` words."""
        count = 0
        for i, words in lists:
            yield i, words
            count += len(words)
            if count >= WORDS_AT_ONCE:
                return

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids`` without the blank that encoding put before it."""
        parts = [self.surface[i] for i in ids.tolist()]
        text = b"".join(parts)
        first = next((i for i, part in zip(ids.tolist(), parts) if part), None)
        if first is not None and self.opens[first]:
            text = text[1:]
        try:
            return text.decode()
        except UnicodeDecodeError:
            return text.decode(errors="each_byte_replaced")


def _replace_each_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "�" * (error.end - error.start), error.end


@lru_cache(2)
def piece_model(content: bytes) -> PieceModel:
    """The model of a sentencepiece file, kept for as long as the Python worker lives."""
    import codecs

    codecs.register_error("each_byte_replaced", _replace_each_byte)
    return PieceModel(content)


def _content(model_file: str | None) -> bytes:
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_pieces(text: Column, model_file: str | None = None) -> Column:
    """Token ids (array<int>) of ``text`` with the model's end id last.

    Whole texts are encoded, as the library does without sampling. NULL and empty texts give
    only the end id. ``model_file`` is a byte-pair sentencepiece model that leaves texts as
    they are but for a blank in front; it defaults to piece_bpe_32k.model in TOKENIZER_DIR.
    """
    content = _content(model_file)

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        model = piece_model(content)
        end = np.array([model.end_id], "<i4").tobytes()
        ids = [part + end for part in model.encode(texts.to_pylist())]
        offsets = np.concatenate([[0], np.cumsum([len(part) // 4 for part in ids], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))

    return encode(text)


def decode_pieces(ids: Column, model_file: str | None = None) -> Column:
    """The text of token ids; control ids say nothing, and NULL ids give NULL."""
    content = _content(model_file)

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        model = piece_model(content)
        values, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
        known = lists.is_valid().to_numpy(zero_copy_only=False)
        return pa.array([model.decode(values[s:e]) if k else None for s, e, k in zip(offsets, offsets[1:], known)], pa.string())

    return decode(ids)
