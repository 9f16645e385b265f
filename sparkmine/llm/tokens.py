"""Token ids of texts with a byte-pair vocabulary file, quickly and in bounded memory.

The tokenizer never joins letters across a single space, or one or two line
feeds, that stand between two other characters, so a text can be cut there and
the parts encoded on their own. A batch of texts is cut in Arrow, each distinct
part is encoded once, and the texts' ids are gathered from those. Texts with
other runs of white space go through the tokenizer as a whole.
"""

from __future__ import annotations

import os
import re
import sys
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: A plain word: Latin letters that no normaliser composes, after line feeds and before a mark.
_PLAIN = re.compile(r"(\n{0,2})([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([.,]?)")
#: Words take longest to encode, so more of them are kept than of the parts they occur in.
_CACHE_PARTS = 300_000
_CACHE_WORDS = 600_000


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _packed(ids: list[int]) -> bytes:
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


def _loose(part: str) -> bool:
    """Whether white space at an end of this part may join with its neighbours."""
    inner = part.lstrip("\n")
    return not inner or inner.strip() != inner


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, ending each with ``end_id``.

    A special token written out in a text gets its own id, as in the tokenizer
    itself; with ``special_as_text`` it is spelled like any other word.
    """

    def __init__(self, path: str, end_id: int, special_as_text: bool = False):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [] if special_as_text else [token.content for token in added]
        self.tokenizer.encode_special_tokens = True
        self.end = _packed([end_id])
        #: Ids of parts after a space; None for loose parts.
        self.cache: dict[str, bytes | None] = {}
        self.words: dict[str, bytes] = {}
        # What the tokenizer's own normaliser and splitter make of each letter of a plain word.
        letters = [chr(c) for c in range(256) if _PLAIN.fullmatch(chr(c))]
        self.spelling = str.maketrans({c: self._parts("a" + c)[0][1:] for c in letters})
        self.space = self._parts(" a")[0][:-1]
        self.marks = {m: self._whole([m])[0] for m in ".,"} | {"": b""}
        letter, = self._whole(["a"])
        self.breaks = {b: self._whole([b + "a"])[0].removesuffix(letter) for b in ("", "\n", "\n\n")}

    def _parts(self, text: str) -> list[str]:
        normal = self.tokenizer.normalizer
        text = normal.normalize_str(text) if normal else text
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _whole(self, pieces: list[str]) -> list[bytes]:
        return [_packed(e.ids)
                for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def _word(self, word: str) -> bytes:
        """Ids of a spelled word, straight from the byte-pair model."""
        ids = self.words[word] = _packed([t.id for t in self.tokenizer.model.tokenize(word)])
        return ids

    def _encode_parts(self, parts: list[str], spaced: bool) -> list[bytes]:
        """Ids of parts that aren't loose, each after a space if ``spaced`` and no line feed leads it."""
        out, other, known = [], [], self.words
        space = self.space if spaced else ""
        for i, part in enumerate(parts):
            plain = _PLAIN.fullmatch(part)
            if plain:
                breaks, word, mark = plain.groups()
                word = word.translate(self.spelling) if breaks else space + word.translate(self.spelling)
                out.append(self.breaks[breaks] + (known.get(word) or self._word(word)) + self.marks[mark])
            else:
                out.append(b"")
                other.append(i)
        whole = self._whole([" " + parts[i] if spaced and parts[i][0] != "\n" else parts[i] for i in other])
        for i, ids in zip(other, whole, strict=True):
            out[i] = ids
        return out

    def _learn(self, parts: list[str]) -> None:
        """Cache the ids of all ``parts``."""
        if len(self.cache) + len(parts) > _CACHE_PARTS:
            self.cache.clear()
        if len(self.words) > _CACHE_WORDS:
            self.words.clear()
        new = [part for part in parts if part not in self.cache]
        loose = set(filter(_loose, new))
        tight = [part for part in new if part not in loose]
        self.cache.update(dict.fromkeys(loose))
        self.cache.update(zip(tight, self._encode_parts(tight, True), strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, ``end_id`` included."""
        # Each part but a text's first follows a space or starts with its line feeds.
        spaced = pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " \n")
        split = pc.split_pattern(pc.replace_substring(spaced, "\n \n", "\n\n"), " ")
        coded = split.flatten().dictionary_encode()
        parts = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        at = coded.indices.to_numpy()
        self._learn(parts)
        ids = [self.cache[part] for part in parts]
        loose = np.fromiter((i is None for i in ids), bool, len(ids))
        ids = [i or b"" for i in ids]
        lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        table = pa.LargeListArray.from_arrays(
            np.r_[0, np.cumsum(lengths)], np.frombuffer(b"".join(ids), "<u4"))
        gathered = table.take(coded.indices).flatten().to_numpy()
        ends = np.r_[0, np.cumsum(lengths[at])]
        loose_before = np.r_[0, np.cumsum(loose[at])]
        bounds = np.r_[0, np.cumsum(pc.list_value_length(split).to_numpy())].astype(np.int64)
        whole = loose_before[bounds[1:]] > loose_before[bounds[:-1]]
        whole |= np.fromiter((any(token in text for token in self.special) for text in texts), bool, len(texts))
        heads = iter(self._encode_parts([parts[i] for i in at[bounds[:-1]][~whole]], False))
        self.tokenizer.encode_special_tokens = not self.special
        wholes = iter(self._whole([texts[i] for i in np.flatnonzero(whole)]))
        self.tokenizer.encode_special_tokens = True
        out = []
        for a, b, as_one in zip(bounds[:-1], bounds[1:], whole, strict=True):
            head, rest = (next(wholes), b"") if as_one else (next(heads), gathered[ends[a + 1]:ends[b]])
            out.append(np.frombuffer(b"".join([head, rest, self.end]), "<u4"))
        return out


_ENCODERS: dict[tuple[str, int], TextEncoder] = {}


def worker_encoder(path: str, end_id: int) -> TextEncoder:
    """This worker process's encoder for a vocabulary file, kept between tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = (path, end_id)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = TextEncoder(path, end_id)
    return _ENCODERS[key]


def ids_crc32(ids: np.ndarray) -> int:
    """CRC-32 of the ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))
