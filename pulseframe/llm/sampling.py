"""Training rows for the classifiers: who may be learned from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str | Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds == fold


def bounded_sample(df: DataFrame, key: str, label: str, bound: int) -> DataFrame:
    """About ``bound`` rows of each label at most, chosen by a hash of ``key``.

    The same rows come back on every run. Rows without a label are left out.
    Labels are few, so their counts fit the driver.
    """
    df = df.where(F.col(label).isNotNull())
    sizes = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    if not sizes:
        return df
    draw = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 30)) / float(1 << 30)
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, bound / n)])
    return df.where(draw < F.element_at(share, F.col(label)))


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, bound: int) -> tuple[list[str], list[int]]:
    """Texts and labels of about ``bound`` documents of each label; null texts count as empty."""
    few = bounded_sample(labels, key, label, bound).select(key, F.col(label).cast("int").alias("_label"))
    rows = docs.join(F.broadcast(few), key).select(F.coalesce(text, F.lit("")), "_label").collect()
    return [r[0] for r in rows], [r[1] for r in rows]
