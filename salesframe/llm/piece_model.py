"""The vocabulary of a SentencePiece model file, and how texts are cut before lookup."""

from __future__ import annotations

import os
import re
from dataclasses import dataclass

SPACE = "▁"
FILE = "piece_bpe_32k.model"

# No piece holds a space after another character, a tab or line break, or a Latin letter beside
# anything else, so a text can be cut there without changing its pieces.
PRETOKEN = re.compile(r" *(?:[A-Za-zÀ-ɏ]+|[^ \n\tA-Za-zÀ-ɏ]+)| +|[\n\t]")


@dataclass(frozen=True)
class PieceModel:
    """``ids`` maps pieces to ids in order of rank; ``first_byte`` is the id of byte 0."""

    ids: dict[str, int]
    first_byte: int

    def pieces(self) -> dict[int, bytes]:
        """What each id stands for, as UTF-8 bytes with real spaces."""
        out = {i: piece.replace(SPACE, " ").encode() for piece, i in self.ids.items()}
        return out | {self.first_byte + b: bytes([b]) for b in range(256)}


def default_path() -> str:
    """The model file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], FILE)


def load(path: str | None = None) -> PieceModel:
    """Read a BPE model with byte fallback; the vocabulary is small and goes to tasks as a value."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path or default_path())
    n = model.vocab_size()
    ids = {model.id_to_piece(i): i for i in range(n)
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
    # Equal ranks don't occur, so the order of scores is an order of ids.
    order = sorted(ids.values(), key=lambda i: (-model.get_score(i), i))
    if order != sorted(order) and [i for i in order if model.get_score(i) > -1e8] != sorted(
            i for i in order if model.get_score(i) > -1e8):
        raise ValueError("the pieces' ids don't follow their ranks")
    if cut := [piece for piece in ids if not PRETOKEN.fullmatch(piece.replace(SPACE, " "))]:
        raise ValueError(f"texts can't be cut before lookup, as there are pieces such as {cut[0]!r}")
    return PieceModel(ids, model.piece_to_id("<0x00>"))


def pretokens(text: str) -> list[str]:
    """A text with the leading space that the model puts before it, cut into independent parts."""
    return PRETOKEN.findall(" " + text) if text else []
