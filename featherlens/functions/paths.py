"""Path expressions: image extensions, group directory, file name, local paths, crop file names.

All are native Column expressions, so they run inside whole-stage code generation and filters on
them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# File extensions the extraction jobs treat as images.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")
_EXT_GROUP = "(" + "|".join(IMAGE_EXTENSIONS) + ")"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_image_path(path="path", ignore_case: bool = False) -> Column:
    """True when the path ends in .jpg, .jpeg or .png (any case only if ignore_case)."""
    flag = "(?i)" if ignore_case else ""
    return F.coalesce(_col(path).rlike(flag + r"\." + _EXT_GROUP + "$"), F.lit(False))


def group_dir(path="path", marker: str = "images") -> Column:
    """The directory right after the first '/<marker>/', or '' when there is none."""
    return F.regexp_extract(_col(path), "/" + marker + "/([^/]*)/", 1)


def image_filename(path="path", ignore_case: bool = False) -> Column:
    """The last path segment when it has an image extension, else ''."""
    flag = "(?i)" if ignore_case else ""
    return F.regexp_extract(_col(path), flag + r"([^/]+\." + _EXT_GROUP + ")$", 1)


def basename(path="path") -> Column:
    """The last path segment (text after the last '/')."""
    return F.regexp_extract(_col(path), "([^/]*)$", 1)


def local_path(path="path") -> Column:
    """Remove every 'file://', then every 'file:'; nothing else changes."""
    return F.replace(F.replace(_col(path), F.lit("file://"), F.lit("")), F.lit("file:"), F.lit(""))


def sub_dirs(path="path", marker: str = "images") -> Column:
    """The directory names between the first '/<marker>/' and the file name, outermost first."""
    inner = F.regexp_extract(_col(path), "/" + marker + "/(.*)$", 1)
    parts = F.split(inner, "/")
    return F.when(F.instr(_col(path), "/" + marker + "/") > 0, F.slice(parts, 1, F.size(parts) - 1)).otherwise(
        F.array().cast("array<string>")
    )


# Copy suffixes removed from group directory names, and the one trailing marker dropped.
COPY_SUFFIXES = (" (1)", " (2)", " (3)")
FILTERED_SUFFIX = "_fil"
# Known misspelt group directory mapped to its correct name.
DEFAULT_GROUP_ALIASES = {"blackpeopletwittere": "blackpeopletwitter"}


def normalize_group_name(name, aliases: dict[str, str] | None = None) -> Column:
    """Clean a group directory name.

    In order: remove every ' (1)', ' (2)', ' (3)'; strip whitespace; drop one trailing '_fil'; replace
    an exact alias match. Case is kept. The result may be ''.
    """
    from featherlens.functions.text import strip_ws

    c = _col(name)
    for suffix in COPY_SUFFIXES:
        c = F.replace(c, F.lit(suffix), F.lit(""))
    c = strip_ws(c)
    c = F.when(c.endswith(FILTERED_SUFFIX), c.substr(F.lit(1), F.length(c) - len(FILTERED_SUFFIX))).otherwise(c)
    aliases = DEFAULT_GROUP_ALIASES if aliases is None else aliases
    if aliases:
        mapping = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv])
        c = F.when(c.isNull(), c).otherwise(F.coalesce(F.try_element_at(mapping, c), c))
    return c


def crop_path(path="path", detection_id="detection_id", crops_root: str = "/data/crops") -> Column:
    """'<root>/<parent dir or unknown>/<stem>__det_<id>.jpg' for a kept detection of an image."""
    local = local_path(path)
    parent = F.regexp_extract(local, "([^/]*)/[^/]*$", 1)
    parent = F.coalesce(F.nullif(parent, F.lit("")), F.lit("unknown"))
    name = F.regexp_extract(local, "([^/]*)$", 1)
    stem = F.when(F.instr(name, ".") > 0, F.regexp_extract(name, r"^(.*)\.[^.]*$", 1)).otherwise(name)
    return F.concat(F.lit(crops_root.rstrip("/") + "/"), parent, F.lit("/"), stem,
                    F.lit("__det_"), _col(detection_id).cast("string"), F.lit(".jpg"))
