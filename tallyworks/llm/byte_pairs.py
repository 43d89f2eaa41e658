"""Byte-level BPE encoding that tokenizes each distinct word in a block of texts only once.

The result is exact because the byte-level pre-tokenizer always splits at :func:`~tallyworks.llm.blocks.word_ends`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from tallyworks.llm.blocks import (
    block_slices,
    to_binary_array,
    cut_words,
    lengths_to_offsets,
    to_byte_buffer,
    word_ends,
)

ID_TYPE = np.dtype("<u4")

_WORDS_PER_CALL = 256


class BlockTokenizer:
    """Produces the same token ids as running ``tokenizers`` on each full text, without adding special tokens."""

    def __init__(self, tokenizer_json: bytes) -> None:
        self._tokenizer = tokenizer = Tokenizer.from_buffer(tokenizer_json)
        pre_tok = tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tok, pre_tokenizers.ByteLevel)
            and pre_tok.use_regex
            and not pre_tok.add_prefix_space
        )
        if not is_supported or tokenizer.normalizer:
            raise ValueError(
                "Only a byte-level tokenizer without a prefix space or a normalizer can be used"
            )
        added_tokens = {
            token.content: token
            for token in tokenizer.get_added_tokens_decoder().values()
        }
        for content, token in added_tokens.items():
            if (
                token.lstrip
                or token.rstrip
                or len(word_ends(np.frombuffer(f"a{content}".encode(), np.uint8)))
            ):
                raise ValueError(f"The added token {content!r} may span words")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        # Byte-level tokens use one character per byte, except for added tokens.
        vocab = [
            tokenizer.id_to_token(token_id) or ""
            for token_id in range(max(tokenizer.get_vocab().values()) + 1)
        ]
        self._token_bytes = np.array(
            [len(piece.encode() if piece in added_tokens else piece) for piece in vocab]
        )

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Tokenize texts, yielding (row slice, flattened token ids, per-text offsets) for each block."""
        words = cut_words(texts, word_ends)
        chunks = [
            self._encode_words(words.distinct[word_slice])
            for word_slice in block_slices(words.distinct)
        ]
        ids_by_word = pa.chunked_array(chunks, pa.large_binary()).combine_chunks()
        for row_slice in block_slices(texts):
            word_offsets = words.offsets[row_slice.start : row_slice.stop + 1]
            data, offsets = to_byte_buffer(
                ids_by_word.take(words.codes[word_offsets[0] : word_offsets[-1]])
            )
            yield row_slice, data.view(ID_TYPE), offsets[
                word_offsets - word_offsets[0]
            ] // ID_TYPE.itemsize

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Adjacent words share a tokenizer call if no token can span them."""
        data, offsets = to_byte_buffer(words)
        is_batch_boundary = ~np.isin(offsets, word_ends(data), kind="table")
        is_batch_boundary[::_WORDS_PER_CALL] = True
        chunks = [np.empty(0, ID_TYPE)]
        for text in (
            to_binary_array(data, offsets[is_batch_boundary])
            .cast(pa.string())
            .to_pylist()
        ):
            chunks.append(
                np.array(
                    self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                        0
                    ].ids,
                    ID_TYPE,
                )
            )
        token_ids = np.concatenate(chunks)
        token_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )
        return to_binary_array(
            token_ids.view(np.uint8), token_offsets * ID_TYPE.itemsize
        )
