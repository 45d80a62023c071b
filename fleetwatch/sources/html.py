"""HTML rendering of ranked rows: one escaped table per group, built with Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def html_escape(c: Column) -> Column:
    """Escape &, <, >, double and single quotes; NULL renders as an empty cell."""
    s = F.coalesce(c.cast("string"), F.lit(""))
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        s = F.replace(s, F.lit(a), F.lit(b))
    return s


def html_tables(df: DataFrame, by: Sequence[str], cols: Sequence[str], order: str) -> DataFrame:
    """One row per ``by`` group with ``html``: a table of ``cols`` ordered by ``order``.

    Groups are bounded report sizes (a top-k per server), so gathering a group's rendered rows
    into one value is bounded too.
    """
    cells = [F.concat(F.lit("<td>"), html_escape(F.col(c)), F.lit("</td>")) for c in cols]
    row = F.concat(F.lit("<tr>"), *cells, F.lit("</tr>"))
    header = "<tr>" + "".join(f"<th>{c}</th>" for c in cols) + "</tr>"
    title = F.concat_ws(" ", *[html_escape(F.col(b)) for b in by])
    rows = df.select(*by, F.col(order).alias("_o"), row.alias("_row"))
    grouped = rows.groupBy(*by).agg(F.sort_array(F.collect_list(F.struct("_o", "_row"))).alias("_rows"))
    body = F.array_join(F.transform("_rows", lambda x: x["_row"]), "")
    return grouped.select(*by, F.concat(F.lit("<h2>"), title, F.lit("</h2><table>"), F.lit(header), body,
                                        F.lit("</table>")).alias("html"))
