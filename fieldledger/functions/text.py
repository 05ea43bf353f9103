"""String expressions used by forms, exports and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that count as white space when a form field is trimmed.
WHITESPACE = " \t\n\r\x0b\x0c"



def trim_ws(col: Column) -> Column:
    """Trim white space (not only spaces) from both ends."""
    return F.btrim(col, F.lit(WHITESPACE))


def clean_text(col: Column) -> Column:
    """A form's free-text cleanup: null to '', tags removed, white space trimmed."""
    return trim_ws(F.regexp_replace(F.coalesce(col, F.lit("")), r"<[^>]*>", ""))


def blank_to_null(col: Column) -> Column:
    """Trimmed value, or null when nothing is left."""
    t = trim_ws(col)
    return F.when(t == "", F.lit(None).cast("string")).otherwise(t)


def is_blank(col: Column) -> Column:
    """True for null or a value that is empty after trimming white space."""
    return F.coalesce(trim_ws(col) == "", F.lit(True))


def fold_key(col: Column) -> Column:
    """Comparison key for text that is equal ignoring case and trailing spaces."""
    return F.rtrim(F.lower(col))


def split_lines(col: Column) -> Column:
    """Split at every line break: CRLF, LF or CR each count once."""
    return F.split(col, r"\r\n|\n|\r")


def base_name(path: Column) -> Column:
    """The part of a path after its last '/'; the whole path when there is none."""
    return F.substring_index(path, "/", -1)


def file_extension(path: Column) -> Column:
    """Lower-case extension of the base name, '' when there is none."""
    return F.lower(F.regexp_extract(base_name(path), r"\.([^.]*)$", 1))


def safe_file_name(name: Column) -> Column:
    """Anything but letters, digits and ._- replaced by '_'."""
    return F.regexp_replace(name, r"[^A-Za-z0-9._-]", "_")


def escape_html(col: Column, breaks: bool = False) -> Column:
    """Escape & < > " ' for export, optionally turning line breaks into <br />."""
    out = F.replace(col, F.lit("&"), F.lit("&amp;"))
    for raw, entity in (("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#039;")):
        out = F.replace(out, F.lit(raw), F.lit(entity))
    if breaks:
        out = F.regexp_replace(out, r"(\r\n|\n|\r)", "<br />$1")
    return out


def enum_label(col: Column) -> Column:
    """in_progress -> In progress: underscores to spaces, first letter upper-cased."""
    spaced = F.translate(col, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.substring(spaced, 2, 1 << 30))


def text_preview(col: Column, width: int) -> Column:
    """Shorten to ``width`` characters including a trailing ellipsis."""
    return F.when(F.char_length(col) > width,
                  F.concat(F.substring(col, 1, width - 3), F.lit("..."))).otherwise(col)
