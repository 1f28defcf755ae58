"""Token ids of whole texts."""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, islice
from operator import not_

import numpy as np
from tokenizers import Tokenizer

END_ID = 2
#: White space as the tokenizer's splitting rule knows it.
BLANK = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and marks between which a new token always begins.
LETTERS, STOPS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
#: A word with the blanks before it, and without the stops behind it if it has letters only.
#: No token reaches beyond such a piece, so the ids of the pieces, end to end, are those of
#: the whole text.
PIECE = re.compile(f"[{BLANK}]*+[{LETTERS}]++(?=[{BLANK}{STOPS}]|$)|[{BLANK}]*+[^{BLANK}]++|[{BLANK}]++")
#: Pieces that a Python worker remembers, which take some 250 MB.
KNOWN_PIECES = 1_200_000
#: Texts whose new pieces are encoded together.
TOGETHER = 200


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Pieces(dict):
    """The ids of every piece met so far, as little-endian 32-bit integers."""

    def __init__(self, path: str, room: int) -> None:
        super().__init__()
        self.room = room
        # A task has one core; threads of its own would take those of others.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)

    def ids(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; those not met before are encoded in one call."""
        if len(self) >= self.room:
            self.clear()
        found = list(map(self.get, pieces))
        missing = list(compress(range(len(found)), map(not_, found)))
        new = list({pieces[k] for k in missing})
        for piece, encoding in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            ids = encoding.ids
            self[piece] = struct.pack(f"<{len(ids)}I", *ids)
        for k in missing:
            found[k] = self[pieces[k]]
        return found


@lru_cache(maxsize=2)
def known_pieces(path: str, room: int) -> Pieces:
    """Kept from task to task by a Python worker."""
    return Pieces(path, room)


def token_ids(texts: Iterable[str | None], path: str, room: int = KNOWN_PIECES) -> Iterator[np.ndarray]:
    """The ids of every text with ``END_ID`` behind them; a null text is an empty one."""
    known, texts = known_pieces(path, room), iter(texts)
    end = struct.pack("<I", END_ID)
    while some := [PIECE.findall(text or "") for text in islice(texts, TOGETHER)]:
        ids = iter(known.ids(list(chain.from_iterable(some))))
        for pieces in some:
            yield np.frombuffer(b"".join(islice(ids, len(pieces))) + end, "<u4")
