"""Cutting text where no tokenizer merges across, and remembering what each piece encodes to."""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Unicode's White_Space characters. Python's own \s also holds U+001C to U+001F.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

# A word with the white space before it. Split patterns that never put white space after
# other characters in one pre-token see each such piece as they see it inside the text.
split_chunks = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+").findall


# Letters whose case and composed form no normaliser disputes, and common marks after them.
# Split patterns keep a leading space with the letters and put the marks in their own piece.
_LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff"
_word_and_marks = re.compile(f"( ?[{_LETTERS}]+)([.,;:!?]+)").fullmatch
_plain_word = re.compile(f" ?[{_LETTERS}]+").fullmatch


def word_encoder(tokenizer: Tokenizer, fold: bool) -> Callable[[str], list[int]]:
    """Encode a chunk; plain words go straight to the byte-level model, past the splitting.

    ``fold`` says that the tokenizer drops white space and case.
    """
    spell = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
    bytes_of = {code: spell(chr(code))[0][0] for code in range(256) if chr(code).isalpha() or code == 32}
    model = tokenizer.model

    def encode(chunk: str) -> list[int]:
        if _plain_word(chunk):
            word = chunk.lstrip(" ").lower() if fold else chunk
            return [token.id for token in model.tokenize(word.translate(bytes_of))]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return encode


# Where Python or Arrow would cut or fold a text unlike the tokenizers: special tokens,
# letters with several lower-case forms, separators that only they count as white space,
# and the mark that the cutting below uses.
_UNLIKE = "<\\||[\u0130\u03a3\\x1c-\\x1f]"
_MARK = "\x00"
_WORD_END = f"([^\\s\\x0b\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000])([ \\t\\r\\n\\f])"


def chunk_lists(texts: pa.Array, fold: bool, ends: str = _WORD_END, slow: Callable = split_chunks) -> pa.ListArray:
    """The chunks of each text; with ``fold``, in lower case and without white space.

    ``ends`` matches a chunk's last character and the next one's first, each as a group.
    ``slow`` cuts the few texts that hold characters this way can't tell apart.
    """
    texts = texts.fill_null("")
    odd = pc.match_substring_regex(texts, _UNLIKE if fold else _MARK)
    plain = texts.filter(pc.invert(odd)) if odd.true_count else texts
    if fold:
        lists = pc.utf8_split_whitespace(pc.utf8_lower(plain))
    else:
        lists = pc.split_pattern(pc.replace_substring_regex(plain, ends, f"\\1{_MARK}\\2"), _MARK)
    if odd.true_count:
        rest = pa.array([slow(t) for t in texts.filter(odd).to_pylist()], lists.type)
        order = np.argsort(np.argsort(odd.to_numpy(zero_copy_only=False), kind="stable"), kind="stable")
        lists = pa.concat_arrays([lists, rest]).take(pa.array(order))
    return lists


class ChunkTable(dict):
    """Chunk to a value that adds up: a fixed first tier, then what this worker has encoded.

    Once ``room`` further chunks are held, they become the older half; chunks that are still
    in use come back from it and the rest go at the next turn, so memory stays bounded. Very
    long chunks are encoded each time.
    """

    def __init__(self, encode: Callable, frequent: dict | None = None, room: int = 300_000):
        super().__init__(frequent or {})
        self.encode, self.frequent, self.room, self.older = encode, frequent or {}, room, {}

    def __missing__(self, chunk: str):
        value = self.older.get(chunk)
        if value is None:
            parts = _word_and_marks(chunk)
            value = self[parts[1]] + self[parts[2]] if parts else self.encode(chunk)
        if len(chunk) <= 64:
            if len(self) >= len(self.frequent) + self.room:
                self.older = dict(self)
                self.clear()
                self.update(self.frequent)
            self[chunk] = value
        return value

    def column(self, lists: pa.ListArray) -> tuple[list, np.ndarray, np.ndarray]:
        """Values of the distinct chunks, which of them each chunk is, and the rows' bounds."""
        coded = lists.flatten().dictionary_encode()
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return [self[c] for c in coded.dictionary.to_pylist()], coded.indices.to_numpy(), bounds


_TABLES: dict = {}


def worker_table(key, make: Callable):
    """What ``make`` gives, kept under ``key`` in this worker process from task to task."""
    if key not in _TABLES:
        _TABLES.clear()
        _TABLES[key] = make()
    return _TABLES[key]
