"""Token ids and token counts of whole texts, encoding each distinct word once per Python worker.

A byte-pair tokenizer never merges across the start of a white-space run, so the ids of a text are
the ids of its words put together. Words repeat far more often than texts do: the words of a batch
are numbered by Arrow, the few new ones go through the tokenizer, and numpy puts the ids of each
text together.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space as Unicode defines it, which is what the tokenizers' own patterns call white space.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f"[{WHITE}]*[^{WHITE}]+|[{WHITE}]+")
#: True of texts that hold white space other than single spaces and line feeds between words.
UNEVEN = (
    r"[\x00\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{2581}\x{3000}]"
    r"|[ \n][ \n]|^[ \n]|[ \n]$"
)
#: Words of letters up to U+024F, which no normaliser changes but for their case.
LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-įı-ɏ]+")
#: Marks that often follow a word.
MARKS = ".,;:!?*#$%&|"
#: Marks a piece that is a whole text. It is no white space, and texts that hold it are never cut.
WHOLE = "\x00"
#: Distinct words that one worker keeps at most; the memo starts anew beyond that.
MEMO_WORDS = 800_000
#: Text bytes that are worked on at once. A longer text is a slice of its own.
SLICE_BYTES = 6_000_000


def _byte_letters() -> dict[int, str]:
    """The letter for which each byte stands in byte-level vocabularies: itself if printable, else one from U+0100 on."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [x for x in range(256) if x not in kept]
    return {x: chr(x) for x in kept} | {x: chr(256 + i) for i, x in enumerate(moved)}


_LETTERS = _byte_letters()
_SPELLING = {c: "".join(_LETTERS[b] for b in chr(c).encode()) for c in range(0xC0, 0x250)}


class JsonTokenizer:
    """Ids of pieces of text as the ``tokenizers`` library gives them, without added special tokens.

    ``spaced`` says how the vocabulary treats white space: True if a space belongs to the word after
    it (byte-level vocabularies), False if white space is dropped and case ignored (word vocabularies).
    """

    def __init__(self, path: str, spaced: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.whole, self.spaced = Tokenizer.from_file(path), spaced
        self.model, self.lead = self.whole.model, _LETTERS[32] if spaced else ""

    def encode(self, piece: str) -> bytes:
        """``piece``: white space, then a word. Plain words go straight to the library's merge model."""
        word = piece[1:]
        if piece[:1] == " " and LATIN.fullmatch(word):
            word = (word if self.spaced else word.lower()).translate(_SPELLING)
            ids = [x.id for x in self.model.tokenize(self.lead + word)]
        else:
            ids = self.whole.encode(piece, add_special_tokens=False).ids
        return np.array(ids, dtype="<u4").tobytes()


class PieceTokenizer:
    """Ids as the ``sentencepiece`` library gives them, without begin and end marks.

    The library puts a space before each text, so a piece that starts with a space is given without it.
    """

    def __init__(self, path: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)

    def encode(self, piece: str) -> bytes:
        if piece[:1] == " " or piece[:1] == WHOLE:
            ids = self.model.encode(piece[1:])
        elif piece[:1] == "\n":  # only inside texts: without the space that the library puts first
            ids = self.model.encode(piece)[1:]
        else:
            ids = self.model.encode(piece)
        return np.array(ids, dtype="<u4").tobytes()


@dataclass
class Encoded:
    """Ids of a slice of texts: text ``i`` has ``ids[ends[i - 1]:ends[i]]``. ``stops``: ends of sentences, in ids."""

    ids: np.ndarray
    ends: np.ndarray
    stops: np.ndarray


class TextEncoder:
    """Encodes whole texts piece by piece with one of the tokenizers above. NULL counts as empty."""

    def __init__(self, tokenizer: JsonTokenizer | PieceTokenizer):
        self.tokenizer, self.known = tokenizer, {}
        self.splits_marks = isinstance(tokenizer, JsonTokenizer)  # their patterns part letters from marks

    def _learn(self, pieces: list[str]) -> list[bytes]:
        known, encode = self.known, self._encode
        if len(known) > MEMO_WORDS:
            known.clear()
        out = list(map(known.get, pieces))
        for i, ids in enumerate(out):
            if ids is None:
                out[i] = encode(pieces[i])
        return out

    def _encode(self, piece: str) -> bytes:
        """Ids of a piece that may be new. Marks after a word are pieces of their own."""
        ids = self.known.get(piece)
        if ids is None:
            word = piece.rstrip(MARKS)
            if self.splits_marks and piece[:1] == " " and 1 < len(word) < len(piece) and LATIN.fullmatch(word, 1):
                ids = self._encode(word) + self._encode(piece[len(word) :])
            else:
                ids = self.tokenizer.encode(piece)
            self.known[piece] = ids
        return ids

    def _cut(self, text: str) -> list[str]:
        """Pieces of a text with uneven white space."""
        return [WHOLE + text] if isinstance(self.tokenizer, PieceTokenizer) else CHUNKS.findall(text)

    def encode(self, texts: pa.Array, sentences: bool = False) -> Encoded:
        """Ids of all texts, and with ``sentences`` also where their sentences and lines end."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        uneven = pc.match_substring_regex(texts, UNEVEN).to_numpy(zero_copy_only=False)
        even = pc.if_else(pa.array(~uneven), texts, "")
        # "a b\nc" becomes the words "a", "b" and "\nc"; a space leads all but those with a line feed
        words = pc.split_pattern(pc.replace_substring(even, "\n", " \n"), " ")
        numbered = words.flatten().dictionary_encode()
        n = np.diff(words.offsets.to_numpy())
        number = numbered.indices.to_numpy().astype(np.int64)
        pieces = [x if x[:1] == "\n" else " " + x if x else "" for x in numbered.dictionary.to_pylist()]
        first = np.cumsum(n) - n
        if not isinstance(self.tokenizer, PieceTokenizer):  # no space before the first word of a text
            heads = [pieces[i][1:] for i in number[first]]
            number[first] = len(pieces) + np.arange(len(heads))
            pieces += heads
        if uneven.any():
            rows = np.split(number, np.cumsum(n)[:-1])
            for i in np.flatnonzero(uneven):
                own = self._cut(texts[int(i)].as_py())
                rows[i] = len(pieces) + np.arange(len(own))
                pieces += own
            n, number = np.fromiter(map(len, rows), dtype=np.int64, count=len(rows)), np.concatenate(rows)
        ids = pa.array(self._learn(pieces), pa.large_binary()).take(pa.array(number))
        piece_ends = np.frombuffer(ids.buffers()[1], dtype=np.int64)[: len(number) + 1] // 4
        flat = np.frombuffer(ids.buffers()[2] or b"", dtype="<u4")[: piece_ends[-1]]
        stops = np.empty(0, dtype=np.int64)
        if sentences:
            closing = np.array([x[-1:] in (".", "!", "?") for x in pieces], dtype=bool)
            opening = np.array([x[:1] == "\n" for x in pieces], dtype=bool)
            stops = np.unique(np.concatenate([piece_ends[1:][closing[number]], piece_ends[:-1][opening[number]]]))
        return Encoded(flat, piece_ends[np.cumsum(n)], stops)


def slices(texts: pa.Array, most: int = SLICE_BYTES):
    """The texts of a batch in runs of about ``most`` bytes: pairs of first row and texts."""
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = (np.cumsum(size, dtype=np.int64) - size) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)] if len(texts) else [0]
    for a, b in zip(cuts, cuts[1:], strict=False):
        yield a, texts.slice(a, b - a)
