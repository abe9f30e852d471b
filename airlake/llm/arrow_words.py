"""Words of whole batches of texts, by Arrow kernels."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def batch_words(texts: pa.Array, between: str | None = None, fold: bool = True) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Distinct words of a batch, the place of each token among them, and the tokens of each text.

    With ``fold`` A-Z count as a-z. Words are what lies between matches of the regular expression
    ``between`` (ASCII white space by default). A null text has no words.
    """
    texts = texts.fill_null("")
    texts = pc.ascii_lower(texts) if fold else texts
    parts = pc.split_pattern_regex(texts, between) if between else pc.ascii_split_whitespace(texts)
    flat, parent = pc.list_flatten(parts), pc.list_parent_indices(parts)
    some = pc.greater(pc.binary_length(flat), 0)
    tokens = flat.filter(some).dictionary_encode()
    lengths = np.bincount(parent.filter(some).to_numpy(), minlength=len(texts))
    return tokens.dictionary, tokens.indices.to_numpy(), lengths


def raw_words(words: pa.Array) -> list[bytes]:
    """The words as UTF-8."""
    return words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
