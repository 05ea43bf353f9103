"""Token ids under a byte-level BPE vocabulary."""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import tiktoken

#: The word pattern of this tokenizer family.
PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""

#: A run of white space that is too long for the pattern's search, which goes back over it.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def byte_bpe_encoder(vocabulary: str) -> Callable[[str], list[int]]:
    """A function from a text to its ids.

    ``vocabulary`` is the content of a ``tokenizers`` JSON file of byte-level BPE, whose
    ids follow the order of its merges. As with ``tokenizers``, the name of a special token
    in a text gives that token's id.
    """
    letters = _byte_letters()
    found = json.loads(vocabulary)
    special = {token["content"]: token["id"] for token in found.get("added_tokens", [])}
    ranks = {bytes(letters[c] for c in token): i
             for token, i in found["model"]["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
    special_next = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def encode(text: str) -> list[int]:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # As in the pattern, the last white space belongs to a word that follows.
            whole = run.end() == len(text) or special_next.match(text, run.end())
            stop = run.end() if whole else run.end() - 1
            ids += encoding.encode(text[at:run.start()], allowed_special="all")
            ids += encoding._encode_single_piece(text[run.start():stop])
            at = stop
        return ids + encoding.encode(text[at:], allowed_special="all")

    return encode
