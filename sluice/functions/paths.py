"""Path expressions for the stage layout ``<root>/<schema>/tables/<table>/<run_id>/<rest>``.

Stage listings carry raw names (blanks, ``%`` and non-ASCII letters kept), while
copy histories and Spark's ``_metadata.file_path`` may carry %XX escapes. Every
comparison between the two goes through :func:`percent_decode`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_ID_PATTERN = "run_[0-9]{8}_[0-9]{6}"


def percent_decode(col: Column) -> Column:
    """Decode %XX escapes (two hex digits) and nothing else.

    ``+`` stays ``+`` and a ``%`` not followed by two hex digits stays as is, so
    the result is the raw name. Runs JVM-side via ``url_decode`` after those two
    characters are escaped themselves.
    """
    plus_kept = F.regexp_replace(col, r"\+", "%2B")
    lone_kept = F.regexp_replace(plus_kept, r"%(?![0-9A-Fa-f]{2})", "%25")
    return F.when(col.contains("%"), F.url_decode(lone_kept)).otherwise(col)


def stage_path_parts(path: Column, root: str) -> dict[str, Column]:
    """table_schema, table_name, run_id and rest of a stage path; NULL when it does not fit.

    One split of the part after the root, and a pattern check on the short run
    folder name only, so a listing of billions of objects is parsed cheaply.
    """
    rel = relative_to_root(path, root)
    bits = F.split(rel, "/", 5)
    fits = (
        (F.size(bits) == 5)
        & (bits[1] == F.lit("tables"))
        & (bits[0] != F.lit(""))
        & (bits[2] != F.lit(""))
        & (bits[4] != F.lit(""))
        & bits[3].rlike("^" + RUN_ID_PATTERN + "$")
    )

    def part(i: int) -> Column:
        return F.when(fits, bits[i])

    return {"table_schema": part(0), "table_name": part(2), "run_id": part(3), "rest": part(4)}


def is_data_file(rest: Column) -> Column:
    """A Parquet data file directly in the run folder, not hidden and not a marker."""
    return (
        ~rest.contains("/")
        & rest.endswith(".parquet")
        & ~rest.startswith(".")
        & ~rest.startswith("_")
    )


def is_success_marker(rest: Column) -> Column:
    return rest == F.lit("_SUCCESS")


def relative_to_root(path: Column, root: str) -> Column:
    """The part of ``path`` after ``<root>/``; NULL when the path is outside the root."""
    prefix = root.rstrip("/") + "/"
    return F.when(path.startswith(prefix), path.substr(F.lit(len(prefix) + 1), F.lit(1 << 30)))


def raw_file_relative_to(path: Column, root: str) -> Column:
    """The part of a raw (unescaped) file path after ``root``, compared by path part,
    so ``file:/x``, ``file:///x`` and ``/x`` all match a root given in any of those forms."""
    root_path = _uri_path(root.rstrip("/")) + "/"
    pos = F.locate(root_path, path)
    return F.when(pos > 0, path.substr(pos + F.lit(len(root_path)), F.lit(1 << 30)))


def file_relative_to(path: Column, root: str) -> Column:
    """Raw path of a file relative to ``root``, from a URI such as ``_metadata.file_path``.

    The URI's %XX escapes are decoded first, so the result equals the raw name a
    listing of the stage shows.
    """
    return raw_file_relative_to(percent_decode(path), root)


def _uri_path(p: str) -> str:
    """Strip a scheme and authority: ``file:///a/b`` and ``s3a://bucket/a/b`` to their paths."""
    if "://" in p:
        rest = p.split("://", 1)[1]
        if p.startswith("file://"):
            return rest if rest.startswith("/") else "/" + rest.split("/", 1)[-1]
        return "/" + rest.split("/", 1)[1] if "/" in rest else "/"
    if p.startswith("file:"):
        return p[len("file:"):]
    return p


def run_id_of(path: Column) -> Column:
    """The ``run_<YYYYMMDD>_<HHMMSS>`` folder named in a path, NULL when absent."""
    return F.nullif(F.regexp_extract(path, "/(" + RUN_ID_PATTERN + ")/[^/]*$", 1), F.lit(""))
