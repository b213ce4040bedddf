"""Token counts of whole texts: Arrow batches in, lengths out, no ids kept.

A record batch may hold texts of very different sizes, so texts are cut at
boundaries that no token crosses and the pieces are encoded in groups of about
equal bytes; memory follows the group size, not the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.bpe import byte_level_encoder, cut_text

PIECE_CHARS = 1 << 16
GROUP_BYTES = 1 << 20


@lru_cache(maxsize=4)
def piece_counter(path: str) -> tuple[Callable[[list[str]], list[int]], bool]:
    """A function giving the token count of each text, and whether texts may be cut."""
    if path.endswith(".model"):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in model.encode(texts, num_threads=1)], False
    encoder = byte_level_encoder(path)
    return lambda texts: [len(ids) for ids in encoder.encode_batch(texts)], encoder.covered


def byte_groups(sized: list[tuple[int, str]], limit: int) -> Iterator[list[tuple[int, str]]]:
    """Consecutive groups whose texts come to about ``limit`` bytes."""
    group, held = [], 0
    for owner, piece in sized:
        group.append((owner, piece))
        held += len(piece) if piece.isascii() else len(piece.encode())
        if held >= limit:
            yield group
            group, held = [], 0
    if group:
        yield group


def count_tokens(texts_df: DataFrame, tokenizer_path: str, text: str = "text",
                 count: str = "n_tokens") -> DataFrame:
    """``texts_df`` without its text, with each text's token count as ``count``.

    Counts equal those of the library the file belongs to (tokenizers for
    ``.json``, sentencepiece for ``.model``) without begin, end or padding tokens.
    Null and empty texts have none. Repeated rows are counted each; other columns
    pass through, but for one already named ``count``, which is replaced.
    """
    kept = [name for name in texts_df.columns if name not in (text, count)]
    schema = texts_df.select(*(F.col(f"`{name}`") for name in kept),
                             F.lit(0).cast("long").alias(count)).schema

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter, may_cut = piece_counter(tokenizer_path)
        for batch in batches:
            totals = [0] * batch.num_rows
            pieces = ((row, piece) for row, value in enumerate(batch.column(text))
                      for whole in [value.as_py() or ""]
                      for piece in (cut_text(whole, PIECE_CHARS) if may_cut else [whole]))
            for group in byte_groups(pieces, GROUP_BYTES):
                for (row, _), found in zip(group, counter([piece for _, piece in group]),
                                           strict=True):
                    totals[row] += found
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(totals, pa.int64())],
                names=[*kept, count])

    return texts_df.select(*(F.col(f"`{name}`") for name in [*kept, text])).mapInArrow(
        lengths, schema)
