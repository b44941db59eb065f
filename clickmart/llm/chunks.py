"""Split texts at guaranteed byte-level BPE token boundaries, so that duplicate chunks are tokenized only once."""

import re

import numpy as np


def is_plain_byte_level(spec: dict) -> bool:
    """Return whether a parsed `tokenizers` file describes a tokenizer that is compatible with `find_chunk_boundaries`."""
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    return (
        model["type"] == "BPE"
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or spec["normalizer"])
        and not any(
            map(
                model.get,
                (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                    "ignore_merges",
                ),
            )
        )
        and not any(
            token[option]
            for token in spec["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
        and all(
            re.fullmatch(r"[^A-Za-z\s]\S*", token["content"])
            for token in spec["added_tokens"]
        )
    )


def find_chunk_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, spaces or newlines after visible ASCII, and spaces before ASCII letters."""
    is_visible = (data > 32) & (data < 127)
    is_letter = (data | 32) - np.uint8(ord("a")) < 26
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (is_space | (data == ord("\n")))[1:]
    is_boundary[:-2] |= is_space[:-1] & is_letter[1:]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
