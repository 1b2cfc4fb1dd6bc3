"""Remove lines repeated across a site's pages, such as menus and footers, using only built-in DataFrame functions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellcycle.llm.frames import stage
from wellcycle.scratch import scratch_scope

BOILERPLATE_RATIO = 0.05


def drop_site_boilerplate(
    pages: DataFrame, ratio: float = BOILERPLATE_RATIO
) -> DataFrame:
    """Remove from each page (``page_id``, ``host``, ``text``) the lines found on over ``ratio`` of its host's pages.

    Frequency is computed per host, so a footer is removed even from a five-page site, while a globally common line is
    kept on sites where it is rare. Lines that appear on only one page, or exactly at the ratio, are kept.

    Returns one row per input row with a non-null ID: ``page_id``, ``host``, the cleaned ``text``, ``n_lines`` and
    ``n_dropped``. Lines are trimmed of spaces, tabs and carriage returns and compared by the MD5 digest of the whole
    line. Blank lines are removed and not counted. Null text is treated as empty. Pages with a null or empty host are
    exempt from boilerplate removal. A line counts once per page, and duplicate rows of a page count as one page. Pages
    and lines can be any length. Extra columns are ignored, and empty input returns no rows.

    Counts are partially aggregated before each shuffle and text is only shuffled by page, so no single task has to
    process an entire host.
    """
    raw_lines = F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")
    lines = F.array_remove(
        F.transform(raw_lines, lambda line: F.btrim(line, F.lit(" \t\r"))), ""
    )
    page_lines = pages.where(F.col("page_id").isNotNull()).select(
        "page_id", F.col("host").cast("string"), lines.alias("lines")
    )
    digests = F.transform("lines", lambda line: F.unhex(F.md5(line)))
    page_lines = stage(
        page_lines.withColumns(
            {"row": F.monotonically_increasing_id(), "digests": digests}
        ),
        "page-lines",
    )
    pages_with_host = page_lines.where("host != ''")
    with scratch_scope(pages.sparkSession):
        boilerplate = stage(_find_frequent_lines(pages_with_host, ratio), "boilerplate")
        exploded_lines = pages_with_host.select(
            "row", "host", F.posexplode("digests").alias("place", "line")
        )
        dropped = exploded_lines.join(
            boilerplate, ["host", "line"], "left_semi"
        ).groupBy("row")
        dropped = stage(
            dropped.agg(F.collect_list("place").alias("dropped")),
            "dropped-lines",
            outlive_scope=True,
        )
    dropped_indices = F.coalesce("dropped", F.array().cast("array<int>"))
    retained_indices = F.array_except(
        F.transform("lines", lambda _, i: i), dropped_indices
    )
    return page_lines.join(dropped, "row", "left").select(
        "page_id",
        "host",
        F.array_join(
            F.transform(retained_indices, lambda i: F.get("lines", i)), "\n"
        ).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.size(dropped_indices).cast("long").alias("n_dropped"),
    )


def _find_frequent_lines(page_lines: DataFrame, ratio: float) -> DataFrame:
    """Return the ``host`` and ``line`` digest of each boilerplate line."""
    host_page_counts = stage(
        page_lines.groupBy("host").agg(F.count_distinct("page_id").alias("host_pages")),
        "host-pages",
    )
    grouped_lines = page_lines.select(
        "host", "page_id", F.explode("digests").alias("line")
    ).groupBy("host", "line")
    repeated_lines = grouped_lines.agg(
        F.count_distinct("page_id").alias("pages")
    ).where("pages > 1")
    line_counts = stage(repeated_lines, "repeated-lines").join(host_page_counts, "host")
    return line_counts.where(F.col("pages") / F.col("host_pages") > ratio).select(
        "host", "line"
    )
