"""Token ids of many texts through a cache of word encodings, equal to encoding each text as a whole."""

from __future__ import annotations

import os
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from citylake.llm.text import gather_runs

CACHED_WORDS = 600_000
ENCODED_BYTES = 2_500_000
TWO_SPACES = r"[\x09-\x0D\x{85}\p{Z}]{2}"
TRAILING = ".,;:!?"


class TextEncoder:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library, no special tokens added.

    Both supported kinds of byte-pair tokenizer start a new piece between a
    character and the space or line break after it, and between a letter or digit
    and following punctuation. Pieces cut there are therefore encoded once and
    looked up afterwards. A tokenizer that keeps white space may join runs of it,
    so its texts with two white-space characters in a row are encoded whole. Some
    letters become a letter and a mark when a tokenizer normalises them, and a mark
    joins the punctuation behind it; such words keep their punctuation.

    The cache holds ``CACHED_WORDS`` words. When it is full, the half that fewer
    slices of text used makes room.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.keeps_space = self._ids([" a"]) != self._ids(["a"])
        self.separable: dict[str, bool] = {}
        # Entry 0 is the empty run.
        self.words = pa.array([""])
        self.flat, self.used = np.empty(1 << 20, np.uint16 if self.small else np.uint32), 0
        self.starts, self.lengths, self.uses = np.zeros(1 << 18, np.int64), np.zeros(1 << 18, np.int32), np.zeros(1 << 18, np.int32)

    def _make_room(self) -> None:
        """Forget the less used half of the cache, and let later uses count more than earlier ones."""
        count = len(self.words)
        kept = np.zeros(count, bool)
        kept[np.argsort(-self.uses[:count], kind="stable")[: count // 2]] = True
        kept[0] = True
        self.words = self.words.filter(pa.array(kept))
        lengths = self.lengths[:count][kept]
        ids = self.flat[gather_runs(self.starts[:count][kept], lengths)]
        self.flat[: len(ids)], self.used = ids, len(ids)
        self.uses[: len(lengths)] = self.uses[:count][kept] // 2
        self.starts[: len(lengths)], self.lengths[: len(lengths)] = np.cumsum(lengths) - lengths, lengths

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _entries(self, words: pa.Array) -> np.ndarray:
        """The cache entry of each word; missing words are encoded and added."""
        found = pc.index_in(words, value_set=self.words)
        entries = found.fill_null(0).to_numpy().copy()
        missing = np.flatnonzero(found.is_null().to_numpy(zero_copy_only=False))
        entries[missing] = len(self.words) + np.arange(len(missing))
        new = words.take(pa.array(missing))
        for k in range(0, len(new), 20_000):
            self._store(new.slice(k, 20_000))
        self.uses[entries] += 1
        return entries

    def _store(self, words: pa.Array) -> None:
        runs = self._ids(words.to_pylist())
        lengths = np.fromiter(map(len, runs), np.int32, len(runs))
        ids = np.fromiter(chain.from_iterable(runs), self.flat.dtype, int(lengths.sum()))
        first = len(self.words)
        while self.used + len(ids) > len(self.flat):
            self.flat = np.concatenate([self.flat, np.empty_like(self.flat)])
        while first + len(words) > len(self.starts):
            self.starts, self.lengths, self.uses = (np.concatenate([a, np.zeros_like(a)]) for a in (self.starts, self.lengths, self.uses))
        self.flat[self.used : self.used + len(ids)] = ids
        self.starts[first : first + len(words)] = self.used + np.cumsum(lengths) - lengths
        self.lengths[first : first + len(words)] = lengths
        self.uses[first : first + len(words)] = 0
        self.words = pa.concat_arrays([self.words, words])
        self.used += len(ids)

    def _ends_apart(self, words: pa.Array) -> pa.Array:
        """Whether each word ends in a letter or digit that no tokenization joins with punctuation behind it."""
        last = pc.utf8_slice_codeunits(words, -1, None).dictionary_encode()
        letter = pc.match_substring_regex(last.dictionary, r"[\p{L}\p{N}]").to_pylist()
        apart = []
        for c, is_letter in zip(last.dictionary.to_pylist(), letter):
            if is_letter and c not in self.separable:
                whole, own, mark = self._ids([c + ".", c, "."])
                self.separable[c] = whole == own + mark
            apart.append(is_letter and self.separable[c])
        return pa.array(apart, pa.bool_()).take(last.indices)

    def _pairs(self, *parts: tuple[pa.Array, str]) -> list[np.ndarray]:
        """Two cache entries for each piece of each part: the word with what the part puts before it, and its closing punctuation.

        The words of all parts are looked up at once, since a lookup costs as much as the cache is large.
        """
        wanted, cuts = [], []
        for pieces, before in parts:
            words = pc.utf8_rtrim(pieces, characters=TRAILING)
            cut = pc.and_(pc.less(pc.binary_length(words), pc.binary_length(pieces)), self._ends_apart(words))
            heads = pc.if_else(cut, words, pieces).dictionary_encode()
            ended = np.flatnonzero(cut.to_numpy(zero_copy_only=False))
            tails = pc.replace_substring_regex(pieces.take(pa.array(ended)), r"(?s)^.*[^.,;:!?]", "").dictionary_encode()
            wanted += [pc.binary_join_element_wise(before, heads.dictionary, "") if before else heads.dictionary, tails.dictionary]
            cuts.append((heads.indices.to_numpy(), ended, tails.indices.to_numpy()))
        entries = self._entries(pa.concat_arrays(wanted))
        own = np.split(entries, np.cumsum([len(w) for w in wanted])[:-1])
        out = []
        for (heads, ended, tails), of_heads, of_tails in zip(cuts, own[::2], own[1::2]):
            pairs = np.zeros((len(heads), 2), np.int64)
            pairs[:, 0] = of_heads[heads]
            pairs[ended, 1] = of_tails[tails]
            out.append(pairs)
        return out

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text; null counts as empty."""
        if len(self.words) > CACHED_WORDS:
            self._make_room()
        texts = pc.fill_null(texts, "")
        whole = np.zeros(len(texts), bool)
        if self.keeps_space:
            whole = pc.match_substring_regex(texts, TWO_SPACES).to_numpy(zero_copy_only=False)
            cut = pc.replace_with_mask(texts, pa.array(whole), pa.scalar("")) if whole.any() else texts
            lists = pc.split_pattern(pc.replace_substring(cut, "\n", " \n "), " ")
        else:
            lists = pc.ascii_split_whitespace(texts)
        encoded = lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = pc.list_value_length(lists).to_numpy().astype(np.int64)
        if self.keeps_space:
            pairs = self._spaced_pairs(encoded.dictionary, codes, np.cumsum(counts) - counts)
        else:
            pairs = self._pairs((encoded.dictionary, ""))[0][codes]
        lengths = self.lengths[pairs]
        ids = self.flat[gather_runs(self.starts[pairs].ravel(), lengths.ravel())]
        ends = np.concatenate([[0], np.cumsum(lengths.sum(axis=1))])[np.cumsum(counts)]
        sizes = np.diff(ends, prepend=0)
        if whole.any():
            return self._with_whole(texts, whole, ids, sizes)
        return ids, sizes

    def _spaced_pairs(self, distinct: pa.Array, codes: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Cache entries where the space before a piece belongs to it, save at a text's start and around line breaks.

        A line break was cut out with a space on either side, so an empty piece
        next to one, as at the end of a text, stands for nothing.
        """
        broken = pc.index(distinct, "\n").as_py()
        breaks = codes == broken
        bare = breaks.copy()
        bare[1:] |= breaks[:-1]
        bare[firsts] = True
        own, back = np.unique(codes[bare], return_inverse=True)
        spaced, plain = self._pairs((distinct, " "), (distinct.take(pa.array(own)), ""))
        pairs = spaced[codes]
        pairs[bare] = plain[back]
        return pairs

    def _with_whole(self, texts: pa.Array, whole: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        parts = np.split(ids, np.cumsum(sizes)[:-1])
        at = np.flatnonzero(whole)
        for i, own in zip(at, self._ids(texts.take(pa.array(at)).to_pylist())):
            parts[i] = np.array(own, np.uint32)
        return np.concatenate(parts), np.array(list(map(len, parts)), np.int64)


@cache
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file, so that its cache serves later tasks too."""
    return TextEncoder(path)
