"""Text encoders: callables that turn a batch of texts into a matrix with one row per text."""

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from math import inf

import numpy as np
import pyarrow as pa

# Embedding dimension and context length of a BERT-base encoder.
EMBEDDING_WIDTH = 768
MAX_TOKENS = 512

_TOKEN = re.compile(r"\w+|[^\w\s]")


@dataclass(frozen=True)
class HashingEncoder:
    """A deterministic feature-hashing fallback for when no trained encoder is supplied. Lexical, not semantic.

    Each lower-cased word or punctuation mark adds a signed weight to its hash bucket, with earlier
    tokens weighted more heavily. ``max_tokens`` is the context length; ``None`` disables truncation.
    """

    width: int = EMBEDDING_WIDTH
    max_tokens: int | None = MAX_TOKENS

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        tokens = [_TOKEN.findall(text.lower())[: self.max_tokens] for text in texts]
        dict_array = (
            pa.array(tokens, pa.list_(pa.string())).flatten().dictionary_encode()
        )
        distinct_tokens = dict_array.dictionary.cast(pa.binary()).to_pylist()
        hashes = np.fromiter(map(zlib.crc32, distinct_tokens), np.int64)[
            dict_array.indices.to_numpy()
        ]
        counts = np.array([len(text_tokens) for text_tokens in tokens])
        rows = np.repeat(np.arange(len(texts)), counts)
        positions = np.arange(len(hashes)) - (np.cumsum(counts) - counts)[rows]
        weights = ((hashes + 0.5) / 2**31 - 1) / np.log2(positions + 2)
        sums = np.bincount(
            rows * self.width + hashes % self.width, weights, len(texts) * self.width
        )
        return (sums / (1 + np.abs(sums))).reshape(len(texts), self.width)

    def cuts(self, texts: Sequence[str]) -> list[bool]:
        """Return whether each text exceeds the context length and would be truncated."""
        limit = inf if self.max_tokens is None else self.max_tokens
        return [
            len(text) > limit and len(_TOKEN.findall(text)) > limit
            for text in map(str.lower, texts)
        ]


@dataclass
class OnnxEncoder:
    """A BERT-style model exported to ONNX, with its tokenizer file. Requires onnxruntime and tokenizers.

    Both paths must be readable on every executor, for example through ``spark-submit --files``.
    The model is loaded once per task.
    """

    model_path: str
    tokenizer_path: str
    output: str = "pooler_output"
    max_tokens: int = MAX_TOKENS
    texts_per_run: int = 16

    @cached_property
    def _tokenizer(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.tokenizer_path)
        tokenizer.enable_truncation(self.max_tokens)
        tokenizer.enable_padding()
        return tokenizer

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        # Spark already runs one task per core.
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(self.model_path, options)

    def __call__(self, texts: Sequence[str]) -> np.ndarray:
        # Each batch is padded to its longest text, so sort by length to minimize padding.
        order = np.argsort([len(text) for text in texts])
        embeddings = [
            self._run([texts[i] for i in batch])
            for batch in batched(order, self.texts_per_run)
        ]
        return np.concatenate(embeddings)[np.argsort(order)]

    def cuts(self, texts: Sequence[str]) -> list[bool]:
        """Return whether each text exceeds the context length and would be truncated."""
        return [
            bool(encoding.overflowing)
            for encoding in self._tokenizer.encode_batch(texts)
        ]

    def _run(self, texts: list[str]) -> np.ndarray:
        encodings = self._tokenizer.encode_batch(texts)
        fields = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }
        input_feed = {
            model_input.name: np.array(
                [getattr(encoding, fields[model_input.name]) for encoding in encodings],
                np.int64,
            )
            for model_input in self._session.get_inputs()
        }
        return self._session.run([self.output], input_feed)[0]
