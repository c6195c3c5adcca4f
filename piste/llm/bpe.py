"""Exact BPE encoding by backtracking over longest token matches, and table decoding.

An Aho-Corasick automaton over the vocabulary finds the longest token at every place of a word in one pass.
The encoder takes longest matches from left to right. A token may follow another only if no merge would have
crossed the boundary between them, which a memoised table of token pairs answers; where it may not, the encoder
tries the next shorter token and at last steps back, never entering the same place twice. This gives the tokens
that applying all merges in order gives, in time linear in the word.

The vocabulary file is one of the ``tokenizers`` library with word-end marks. Text of printable ASCII and accented
Latin letters is split here; the library normalises and splits anything else. Ids of words met before come from a
bounded cache.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from piste.llm.batches import slices, texts

CACHED_WORDS = 400_000
CACHED_CHUNKS = 100_000
CACHED_LENGTH = 64
LINE_LENGTH = 100_000
WORD_END = "\0"  # stands for the vocabulary's word-end suffix; byte-level text never holds it
LATIN = re.compile(r"[!-~À-ÖØ-öø-ſ]+")  # lower-cased letter by letter, and no two of them compose
LATIN_LINE = re.compile(r"[ !-;=-~À-ÖØ-öø-ſ]*")  # the same with blanks, and without what may begin an added token
LATIN_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^ a-z0-9ß-öø-ſ]+")


class Codec:
    """Encoder for one vocabulary file.

    ``backtracking=False`` leaves the merges of a word to the library, for callers that only need the ids. The tables
    for backtracking are not built then, and the memory goes to a larger cache of words.
    """

    def __init__(self, path: str, backtracking: bool = True):
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.split_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        size = max([*spec["model"]["vocab"].values(), *self.special.values()]) + 1
        self.packed = [i.to_bytes(4, "little") for i in range(size)]
        self.byte_chars = dict(enumerate(_byte_alphabet()))
        if backtracking:
            self._build_tables(spec["model"], size)
        else:
            self.encode_piece = self._library_piece
        self.words = _Cache(self._encode_word, CACHED_WORDS if backtracking else 2 * CACHED_WORDS)
        self.chunks = _Cache(self.encode_chunk, CACHED_CHUNKS)

    def _build_tables(self, model: dict, size: int) -> None:
        """Automaton of all tokens, and for each token its length, next shorter prefix, and the merge that makes it."""
        suffix = model["end_of_word_suffix"]
        marked = {t[: -len(suffix)] + WORD_END if t.endswith(suffix) else t: i for t, i in model["vocab"].items()}
        self.lengths = [0] * size
        self.shorter = [-1] * size
        self.rank = [-1] * size
        self.parts = [(-1, -1)] * size
        self.automaton = ahocorasick.Automaton()
        for token, i in marked.items():
            self.lengths[i] = len(token)
            self.shorter[i] = next((marked[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in marked), -1)
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        self.merges: dict[tuple[int, int], int] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            a, b = (model["vocab"][x] for x in (left, right))
            merged = model["vocab"][left + right]
            self.merges[a, b] = rank
            self.rank[merged], self.parts[merged] = rank, (a, b)
        self.compatible: dict[tuple[int, int], bool] = {}

    def may_follow(self, a: int, b: int) -> bool:
        """Whether the boundary between adjacent tokens a and b outlives every merge."""
        known = self.compatible.get((a, b))
        if known is not None:
            return known
        left, right, before, answer = a, b, len(self.merges) + 1, True
        while True:
            if self.merges.get((left, right), before) < before:
                answer = False
                break
            if self.rank[left] < 0 and self.rank[right] < 0:
                break
            # Undo the later of the two merges; of equal ones the right-hand one came later.
            if self.rank[left] > self.rank[right]:
                before, left = self.rank[left], self.parts[left][1]
            else:
                before, right = self.rank[right] + 1, self.parts[right][0]
        if len(self.compatible) >= 4 * CACHED_WORDS:
            self.compatible.clear()
        self.compatible[a, b] = answer
        return answer

    def _library_piece(self, piece: str) -> bytes:
        return b"".join([self.packed[t.id] for t in self.library.model.tokenize(piece)])

    def encode_piece(self, piece: str) -> bytes:
        """Token ids of one word in the byte-level alphabet."""
        marked = piece + WORD_END
        longest = [-1] * len(marked)
        for end, token in self.automaton.iter(marked):
            longest[end - self.lengths[token] + 1] = token
        dead = bytearray(len(marked) + 1)
        dead[len(piece)] = 1  # the mark belongs to the last character
        ids: list[int] = []
        at, token = 0, longest[0]
        while at < len(marked):
            while token >= 0 and (dead[at + self.lengths[token]] or ids and not self.may_follow(ids[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                ids.append(token)
                at += self.lengths[token]
                token = longest[at] if at < len(marked) else -1
            else:
                dead[at] = 1
                token = ids.pop()
                at -= self.lengths[token]
        return b"".join([self.packed[i] for i in ids])

    def encode_chunk(self, chunk: str) -> bytes:
        """Token ids (little-endian unsigned 32-bit) of text without blanks or newlines inside."""
        ids = []
        for part in self.split_special.split(chunk) if self.split_special and "<" in chunk else (chunk,):
            if part in self.special:
                ids.append(self.packed[self.special[part]])
            elif LATIN.fullmatch(part):
                ids.append(self.words[part.lower()])
            elif part:
                normal = self.library.normalizer.normalize_str(part)
                ids += [self.encode_piece(piece) for piece, _ in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        return b"".join(ids)

    def _encode_word(self, word: str) -> bytes:
        """Token ids of Latin text in lower case without blanks."""
        pieces = LATIN_PIECES.findall(word)
        if len(pieces) != 1:
            return b"".join([self.words[piece] for piece in pieces])
        return self.encode_piece(word if word.isascii() else word.encode().decode("latin-1").translate(self.byte_chars))

    def encode(self, text: str) -> bytes:
        """Token ids of a text, as little-endian unsigned 32-bit integers."""
        return b"".join([self._encode_line(part) for line in text.split("\n") for part in _parts(line)])

    def _encode_line(self, line: str) -> bytes:
        if LATIN_LINE.fullmatch(line):
            return b"".join(map(self.words.__getitem__, line.lower().split(" ")))
        return b"".join(map(self.chunks.__getitem__, line.split(" ")))


def _parts(line: str) -> Iterator[str]:
    """Cut a line at blanks into parts of about LINE_LENGTH characters, so that few words are held at once."""
    at = 0
    while at + LINE_LENGTH < len(line) and (end := line.find(" ", at + LINE_LENGTH)) >= 0:
        yield line[at:end]
        at = end + 1
    yield line[at:]


class Decoder:
    """All token texts in one buffer, each followed by a blank, and where each begins."""

    def __init__(self, path: str):
        ids = {i: token for token, i in Tokenizer.from_file(path).get_vocab(with_added_tokens=True).items()}
        shown = [ids.get(i, "").encode() + b" " for i in range(max(ids) + 1)]
        self.shown = np.frombuffer(b"".join(shown), np.uint8)
        self.begins = np.concatenate(([0], np.cumsum([len(x) for x in shown])))

    def decode(self, ids: bytes) -> bytes:
        """The token texts joined by blanks, in UTF-8, copied from the offset table."""
        tokens = np.frombuffer(ids, "<u4")
        if not len(tokens):
            return b""
        begins = self.begins[tokens]
        sizes = self.begins[tokens + 1] - begins
        ends = np.cumsum(sizes)
        places = np.arange(ends[-1]) + np.repeat(begins - (ends - sizes), sizes)
        return self.shown[places[:-1]].tobytes()


class _Cache(dict):
    """Ids of up to ``size`` words met lately; long words are never kept.

    Half of them at most are new. When there are more, they become the old ones, and the old ones that were not met
    again are dropped, so frequent words stay.
    """

    def __init__(self, encode: Callable[[str], bytes], size: int):
        super().__init__()
        self.encode, self.size, self.old = encode, size, {}

    def __missing__(self, word: str) -> bytes:
        ids = self.old.get(word)
        if ids is None:
            ids = self.encode(word)
        if len(word) <= CACHED_LENGTH:
            if 2 * len(self) >= self.size:
                self.old = dict(self)
                self.clear()
            self[word] = ids
        return ids


def _byte_alphabet() -> list[str]:
    """The character that stands for each byte: printable Latin-1 ones for themselves, the rest from U+0100 on."""
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in kept else chr(next(spare)) for b in range(256)]


@lru_cache(maxsize=2)
def codec(path: str, backtracking: bool = True) -> Codec:
    """The encoder of a vocabulary file, loaded once per Python process."""
    return Codec(path, backtracking)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The decoder of a vocabulary file, loaded once per Python process."""
    return Decoder(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids of every whole text: doc_id, ids (binary: little-endian unsigned 32-bit integers).

    Added tokens are matched in the text as the vocabulary file says; none is put around it. A null or empty
    text has no ids. Repeated rows stay repeated, a null doc_id stays null, other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec(tokenizer_path).encode
        for batch in slices(batches):
            ids = [encode(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return texts(docs).mapInArrow(run, "doc_id bigint, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add decoded (binary: UTF-8) to encoded documents: the token texts, special ones too, joined by blanks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = decoder(tokenizer_path).decode
        for batch in slices(batches, "ids"):
            decoded = pa.array([decode(ids or b"") for ids in batch.column("ids").to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id bigint, ids binary, decoded binary")
