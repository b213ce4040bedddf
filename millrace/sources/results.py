"""Result lines: a JSON key, a tab, then a JSON value, one result per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame


def write_result_lines(df: DataFrame, line: Column | str, order: list[Column | str],
                       path: str) -> None:
    """Writes ``line`` of every row as text, in ``order``.

    Result sets written this way are bounded (top-k lists, winners, one line
    per year), so they are gathered into one partition and sorted there: one
    ordered file, without the sampling pass of a global sort.
    """
    (df.coalesce(1).sortWithinPartitions(*order)
     .select(line if isinstance(line, Column) else df[line])
     .write.mode("errorifexists").text(path))
