"""Encode texts with a `tokenizers` vocabulary, caching the token ids of each distinct word."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillsift.llm.batches import iter_text_chunks, split_words

# Token ids are stored as little-endian, unsigned 32-bit integers.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_BYTES = 16 * 1024 * 1024
_CACHE_RETAIN_FRACTION = 0.7
_DECAY_FACTOR = 0.9
_WORDS_PER_CALL = 512
_IDLE_TIMEOUT_SECONDS = 5
_PROBE_TEXT = " It's  a\tprobe,\r\n\n 12 3 ... ! naïve\x0b\x0cE \u0301 字 字 "


class CachingEncoder:
    """Encoder with a per-word cache that returns the same ids as `Tokenizer.encode` without special tokens.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids. Most words in a corpus
    recur, so their ids are cached. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = self._ids(_PROBE_TEXT) == list(
            chain.from_iterable(map(self._ids, _PROBE_TEXT.split()))
        )
        self._words = pa.array([], pa.binary())
        self._word_ids = pa.array([], pa.large_binary())
        self._uses = np.zeros(0, np.float32)
        if self._by_word:
            # Words never contain a newline, so a newline token can delimit many words in a single call.
            self._tokenizer.add_special_tokens([AddedToken("\n", normalized=False)])

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Yield the token ids of each text as the bytes of a `TOKEN_ID_DTYPE` array."""
        for chunk in iter_text_chunks(texts):
            if self._by_word:
                words, offsets = split_words(chunk)
                ids = self._look_up(words.dictionary).take(words.indices)
                separator = pa.scalar(b"", pa.large_binary())
                yield from pc.binary_join(
                    pa.LargeListArray.from_arrays(offsets, ids), separator
                ).to_pylist()
            else:
                yield from (
                    np.array(self._ids(text), TOKEN_ID_DTYPE).tobytes()
                    for text in chunk.to_pylist()
                )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct `words`, encoding and storing any cache misses."""
        self._forget_rare_words()
        word_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            word_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        self._word_ids = pa.concat_arrays(
            [self._word_ids, pa.array(self._encode_words(misses), pa.large_binary())]
        )
        self._words = pa.concat_arrays([self._words, misses])
        self._uses = np.pad(self._uses, (0, len(misses)))
        self._uses[cache_indices] += 1
        return self._word_ids.take(cache_indices)

    def _forget_rare_words(self) -> None:
        """Evict the least frequently used words until the cache fits, decaying counts so stale entries age out."""
        while self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            retained_indices = np.argsort(-self._uses, kind="stable")[
                : int(len(self._uses) * _CACHE_RETAIN_FRACTION)
            ]
            self._words, self._word_ids = self._words.take(
                retained_indices
            ), self._word_ids.take(retained_indices)
            self._uses = self._uses[retained_indices] * _DECAY_FACTOR

    def _encode_words(self, words: pa.Array) -> Iterator[bytes]:
        for batch in batched(words.to_pylist(), _WORDS_PER_CALL):
            ids = np.array(self._ids(b"\n".join(batch).decode()), TOKEN_ID_DTYPE)
            boundaries = [
                -1,
                *np.flatnonzero(ids == self._tokenizer.token_to_id("\n")).tolist(),
                len(ids),
            ]
            yield from (
                ids[left + 1 : right].tobytes() for left, right in pairwise(boundaries)
            )


_idle_encoders: dict[str, tuple[CachingEncoder, threading.Timer]] = {}


def _evict_encoder(definition: str) -> None:
    _idle_encoders.pop(definition, None)
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


@contextmanager
def borrowed_encoder(definition: str) -> Iterator[CachingEncoder]:
    """Yield an encoder that is reused across tasks in this worker process and freed after an idle timeout."""
    encoder, eviction_timer = _idle_encoders.pop(definition, None) or (
        CachingEncoder(definition),
        None,
    )
    if eviction_timer:
        eviction_timer.cancel()
    yield encoder
    eviction_timer = threading.Timer(
        _IDLE_TIMEOUT_SECONDS, _evict_encoder, [definition]
    )
    eviction_timer.daemon = True
    _idle_encoders[definition] = encoder, eviction_timer
    eviction_timer.start()
