"""Box geometry: integer boxes, labels and the crop window clamped to the image."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_box(xmin="xmin", ymin="ymin", xmax="xmax", ymax="ymax") -> Column:
    """[x1, y1, x2, y2], each coordinate truncated toward zero, never clamped."""
    return F.array(*[_col(c).try_cast("int") for c in (xmin, ymin, xmax, ymax)])


def box_label(name="name", class_id="class_id") -> Column:
    """The class name, else the class id as text."""
    return F.coalesce(_col(name), _col(class_id).cast("string"))


def clamped_window(bbox, width, height) -> Column:
    """[max(0,x1), max(0,y1), min(W,x2), min(H,y2)], or null when empty or the size is unknown."""
    b = _col(bbox)
    w = _col(width)
    h = _col(height)
    x1 = F.greatest(b[0], F.lit(0))
    y1 = F.greatest(b[1], F.lit(0))
    x2 = F.least(b[2], w)
    y2 = F.least(b[3], h)
    ok = w.isNotNull() & h.isNotNull() & (b[2] > b[0]) & (b[3] > b[1]) & (x2 > x1) & (y2 > y1)
    return F.when(ok, F.array(x1, y1, x2, y2))
