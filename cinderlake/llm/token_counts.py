"""Exact token counts of whole texts, with the longest prefix that fits a limit.

Counts come from prefix dynamic programming (see ``tokens.PrefixCounter``), so a
question about truncation or a budget is answered from the same pass.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from cinderlake.llm.tokens import prefix_counter, tokenizer_path


def count_tokens(docs: DataFrame, limit: int = 2048, tokenizer: str | None = None) -> DataFrame:
    """``docs(doc_id, text)`` -> ``(doc_id, n_bytes, n_tokens, over_limit, fit_chars)``, one row per row.

    ``fit_chars`` is the length of the longest prefix, in characters, with at
    most ``limit`` tokens. A null text counts as empty. Other columns are
    ignored, and repeated rows are counted each on its own.
    """
    path = tokenizer_path(tokenizer)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(path)
        for batch in batches:
            rows: list[tuple[int, int, bool, int]] = []
            for text in batch.column(1):
                text = text.as_py() or ""
                ends = counter.counts(text)
                n = int(ends[-1])
                rows.append((len(text.encode()), n, n > limit, counter.longest_prefix(text, limit, ends) if n > limit else len(text)))
            kinds = (pa.int64(), pa.int64(), pa.bool_(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), *columns],
                                             ["doc_id", "n_bytes", "n_tokens", "over_limit", "fit_chars"])

    return docs.select("doc_id", "text").mapInArrow(
        count, "doc_id long, n_bytes long, n_tokens long, over_limit boolean, fit_chars long")
