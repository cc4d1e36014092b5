"""Allow and block verdicts for URLs from host rules and a learned classifier.

Rules decide the URLs they fit. Those URLs also serve as labels: boosted trees
learn from the look of a URL (its length, depth, digits, entropy, parameters and
host suffix) and judge the URLs that no rule fits.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: str) -> Column:
    """Host between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.col(url), _PARTS, 1)
    return F.coalesce(F.translate(host, ascii_uppercase, ascii_lowercase), F.lit(""))


def url_path(url: str) -> Column:
    """Path after the host, up to ``?`` or ``#``; else empty."""
    return F.coalesce(F.regexp_extract(F.col(url), _PARTS, 2), F.lit(""))


def matching_rule(rules: list[tuple[str, str]], host: str = "host", path: str = "path") -> Column:
    """Struct (verdict, rule) of the longest rule that fits, else null.

    A rule is ``(verdict, "host/path")``. It fits its host and all subdomains
    where the URL's path starts with the rule's path. The rules are a short
    list written into the query.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        return F.concat(F.lit("."), F.col(host)).endswith(f".{name}") & F.col(path).startswith(slash + rest)

    ordered = sorted(rules, key=lambda r: -len(r[1]))
    return F.coalesce(*(F.when(fits(r), F.struct(F.lit(v).alias("verdict"), F.lit(r).alias("rule"))) for v, r in ordered))


def _entropy(text: Column) -> Column:
    """Shannon entropy in bits of a string's characters."""
    size = F.char_length(text)
    share = lambda c: (size - F.char_length(F.replace(text, c))) / size
    letters = F.filter(F.array_distinct(F.split(text, "")), lambda c: c != "")
    return F.aggregate(letters, F.lit(0.0), lambda acc, c: acc - share(c) * F.log2(share(c)))


def lexical_features(url: str, host: str = "host", path: str = "path") -> dict[str, Column]:
    """Numbers that describe how a URL looks, all from its text."""
    text = F.coalesce(F.col(url), F.lit(""))
    digits = F.char_length(F.regexp_replace(text, "[^0-9]", ""))
    return {
        "length": F.char_length(text).cast("double"),
        "path_length": F.char_length(path).cast("double"),
        "depth": F.size(F.filter(F.split(path, "/"), lambda x: x != "")).cast("double"),
        "host_labels": F.size(F.split(host, r"\.")).cast("double"),
        "digit_ratio": F.coalesce(F.try_divide(digits, F.char_length(text)), F.lit(0.0)),
        "entropy": F.coalesce(_entropy(text), F.lit(0.0)),
        "parameters": F.size(F.regexp_extract_all(text, F.lit(r"([?&][^=&#]+=)"), F.lit(1))).cast("double"),
        "hyphens": F.char_length(F.regexp_replace(text, "[^-]", "")).cast("double"),
    }


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str]],
    id_column: str = "page_id",
    url: str = "url",
    sample_rows: int = 20_000,
    suffix_rows: int = 20,
    trees: int = 10,
) -> DataFrame:
    """(id, host, path, rule, verdict, block_score) for every row.

    ``rule`` is null where no rule fits; then the trees' verdict holds, with
    ``block_score`` as its probability of block. They learn from about
    ``sample_rows`` of the URLs that rules decide (all, if fewer), chosen by a
    hash of the URL. If the rules give only one verdict, or none, the other
    URLs get that verdict, or allow. Null URLs have no host and no path.
    """
    parts = pages.select(F.col(id_column), F.col(url).alias("url")).withColumns({"host": url_host("url"), "path": url_path("url")})
    ruled = parts.withColumn("found", matching_rule(rules)).select("*", "found.rule", F.col("found.verdict").alias("ruled")).drop("found")
    looks = lexical_features("url")
    suffix = F.substring_index("host", ".", -1)

    counts = {r["ruled"]: r["n"] for r in ruled.where("ruled is not null").groupBy("ruled").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(counts) < 2:
        only = next(iter(counts), ALLOW)
        return ruled.select(
            id_column, "host", "path", "rule", F.coalesce("ruled", F.lit(only)).alias("verdict"), F.lit(float(only == BLOCK)).alias("block_score")
        )
    drawn = F.pmod(F.xxhash64("url"), F.lit(1_000_000)) / F.lit(1e6)
    labelled = (
        ruled.where(F.col("ruled").isNotNull() & (drawn < min(1.0, sample_rows / sum(counts.values()))))
        .select(suffix.alias("suffix"), (F.col("ruled") == BLOCK).cast("double").alias("label"), *(c.alias(n) for n, c in looks.items()))
        .coalesce(4)
        .cache()
    )
    # at most sample_rows / suffix_rows suffixes, so the table is small enough to send to every task
    rates = labelled.groupBy("suffix").agg(F.avg("label").alias("suffix_rate"), F.count(F.lit(1)).alias("n")).where(F.col("n") >= suffix_rows).drop("n")
    base = counts.get(BLOCK, 0) / sum(counts.values())
    columns = VectorAssembler(inputCols=[*looks, "suffix_rate"], outputCol="features")

    def with_features(df: DataFrame) -> DataFrame:
        return columns.transform(df.join(F.broadcast(rates), "suffix", "left").fillna(base, ["suffix_rate"]))

    model = GBTClassifier(maxIter=trees, maxDepth=4, seed=7).fit(with_features(labelled))
    open_urls = ruled.withColumns({"suffix": suffix, **looks})
    score = vector_to_array("probability")[1]
    judged = model.transform(with_features(open_urls)).withColumn("block_score", score)
    learned = F.when(F.col("block_score") >= 0.5, BLOCK).otherwise(ALLOW)
    return judged.select(id_column, "host", "path", "rule", F.coalesce("ruled", learned).alias("verdict"), "block_score")
