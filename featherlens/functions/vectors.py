"""Embedding expressions: validity and cosine similarity, evaluated natively in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_valid_embedding(c="embedding") -> Column:
    """Non-null, non-empty, with at least one non-zero value (never null)."""
    c = _col(c)
    return F.coalesce(F.exists(c, lambda x: x != 0), F.lit(False))


def dot(a, b) -> Column:
    """Dot product of two equal-length numeric arrays, in double."""
    prods = F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def l2_norm(a) -> Column:
    sq = F.transform(_col(a), lambda x: x.cast("double") * x.cast("double"))
    return F.sqrt(F.aggregate(sq, F.lit(0.0).cast("double"), lambda acc, x: acc + x))


def unit_vector(a) -> Column:
    """The vector scaled to length one, in double; its length is computed once, not for each of its values."""
    return F.transform(F.array(l2_norm(a)), lambda norm: F.transform(_col(a), lambda x: x / norm))[0]


def cosine_to_query(v, q, q_norm=None) -> Column:
    """(v/|v|) . (q/(|q| + 1e-12)); a zero-norm v counts as norm 1."""
    v = _col(v)
    q = _col(q)
    vn = l2_norm(v)
    vn = F.when(vn == 0, F.lit(1.0)).otherwise(vn)
    qn = l2_norm(q) if q_norm is None else _col(q_norm)
    return dot(v, q) / vn / (qn + F.lit(1e-12))


def cosine(a, b) -> Column:
    """Plain cosine of two vectors in double (null when either norm is zero)."""
    na = l2_norm(a)
    nb = l2_norm(b)
    return F.try_divide(dot(a, b), na * nb)
