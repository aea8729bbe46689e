"""Fast encoders for tokenizer files: whole texts to arrays of token ids."""

from __future__ import annotations

import base64
import functools
import json
import os
import re
import unicodedata

import numpy as np
import tiktoken
from tokenizers import Tokenizer

# Split pattern that belongs to .tiktoken rank files.
RANK_FILE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Split pattern and normalisation that WordEndEncoder reproduces.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_NORMALISERS = ["NFC", "Replace", "Lowercase"]
_CONTRACTION = re.compile(r"'(?:s|t|re|ve|m|ll|d)")
_END = 1  # the character that marks the end of a word
_LATIN = 0x250  # below it, lower case, letters and digits are the same in every Unicode version


def _classes() -> np.ndarray:
    """0 for white space, 1 letters, 2 numbers, 3 others, for each character below _LATIN."""
    kinds = {"L": 1, "N": 2}
    out = np.array([kinds.get(unicodedata.category(chr(i))[0], 3) for i in range(_LATIN)], np.uint8)
    out[[*range(9, 14), 0x20, 0x85, 0xA0]] = 0
    return out


def _byte_of_symbol() -> dict[str, int]:
    """The byte that each printable symbol of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordEndEncoder:
    """Byte-pair encoding of lower-case words with an end mark, by the merge engine of tiktoken.

    Gives the ids of the ``tokenizers`` library.  Texts with characters beyond extended Latin or
    with the strings of special tokens go through that library itself, which takes longer.
    """

    def __init__(self, path: str, spec: dict):
        self.path = path
        self.special = [t["content"] for t in spec["added_tokens"]]
        suffix, byte = spec["model"]["end_of_word_suffix"], _byte_of_symbol()
        ranks = {}
        for token, number in spec["model"]["vocab"].items():
            if token not in self.special:
                ended = token.endswith(suffix) and token != suffix
                core = token[: -len(suffix)] if ended else token
                ranks[bytes(byte[c] for c in core) + bytes([_END]) * ended] = number
        self.engine = tiktoken.Encoding("words", pat_str=r"[^\x01]*\x01", mergeable_ranks=ranks, special_tokens={})
        self.classes = _classes()

    @functools.cached_property
    def plain(self) -> Tokenizer:
        """The library's own tokenizer, which takes much memory and is loaded only if a text needs it."""
        return Tokenizer.from_file(self.path)

    def __call__(self, text: str) -> np.ndarray:
        codes = np.frombuffer(text.encode("utf-16-le", "surrogatepass"), np.uint16)
        if not len(codes):
            return np.zeros(0, np.uint32)
        if codes.max() >= _LATIN or "\x01" in text or "İ" in text or any(s in text for s in self.special):
            return np.array(self.plain.encode(text, add_special_tokens=False).ids, np.uint32)
        text = text.lower()
        codes = np.frombuffer(text.encode("utf-16-le"), np.uint16)
        kinds = self.classes[codes]
        ends = kinds == 2
        ends[:-1] |= kinds[:-1] != kinds[1:]
        ends[-1] = True
        if "'" in text:
            for found in _CONTRACTION.finditer(text):
                if not found.start() or kinds[found.start() - 1] != 3:
                    ends[found.start()], ends[found.end() - 1] = False, True
        kept = np.flatnonzero(kinds)
        ends = ends[kept]
        places = np.arange(len(kept)) + np.cumsum(ends) - ends
        marked = np.full(len(kept) + np.count_nonzero(ends), _END, np.uint16)
        marked[places] = codes[kept]
        return self.engine.encode_to_numpy(marked.tobytes().decode("utf-16-le"), disallowed_special=())


@functools.cache
def load_encoder(path: str):
    """A function from a text to its ids (without special tokens added) for a tokenizer file.

    ``.json`` files are read as the ``tokenizers`` library does, others as tiktoken rank files.
    """
    if not path.endswith(".json"):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        engine = tiktoken.Encoding("ranks", pat_str=RANK_FILE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        return lambda text: engine.encode_to_numpy(text, disallowed_special=())
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    steps = (spec["normalizer"] or {}).get("normalizers", [])
    splits = (spec["pre_tokenizer"] or {}).get("pretokenizers", [{}])
    if (
        spec["model"].get("end_of_word_suffix")
        and [s["type"] for s in steps] == _NORMALISERS
        and splits[0].get("pattern") == {"Regex": _WORD_PATTERN}
    ):
        return WordEndEncoder(path, spec)
    plain = Tokenizer.from_file(path)
    return lambda text: np.array(plain.encode(text, add_special_tokens=False).ids, np.uint32)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
