"""URL filtering with allow and block rules, falling back to gradient-boosted trees if none match."""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from tastemill.functions.barriers import evaluate_once
from tastemill.llm.columns import (
    LookupTable,
    ascii_lower,
    unpack_row,
    sanitize_text,
    with_generator_column,
)
from tastemill.llm.fitting import bounded_sample
from tastemill.llm.url_rules import Rules, with_matching_rule
from tastemill.session import materialize

# Statistics are kept for the host's last one, two and three labels, and for the file extension.
HOST_SUFFIX_LABELS = (1, 2, 3)
SUFFIX_FOLDS = 4
# Each suffix's block rate is smoothed towards the global rate, weighted as this many examples.
PRIOR_EXAMPLES = 5


@dataclass(frozen=True)
class UrlModel:
    """Suffix statistics and boosted trees. ``trees`` is None unless both classes have examples."""

    suffixes: LookupTable
    block_rate: float
    trees: GBTClassificationModel | None


def extract_host(url: Column) -> Column:
    """Extract the host, from after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from after the host up to ``?`` or ``#``."""
    return regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def train_url_model(
    labelled: DataFrame,
    *,
    url: str = "url",
    blocked: str = "blocked",
    max_examples: int = 10_000,
    num_trees: int = 10,
    max_depth: int = 3,
) -> UrlModel:
    """Fit boosted trees on the lexical features of URLs that are labelled as blocked or not.

    Suffix statistics are computed over all labelled rows. The trees are trained on a hash-based
    sample of at most ``max_examples`` distinct rows, using out-of-fold statistics to prevent target
    leakage. Unlabelled rows are ignored and null URLs are treated as empty.
    """
    examples = labelled.select(
        sanitize_text(url).alias("url"),
        col(blocked).cast("boolean").cast("long").alias("label"),
    ).dropna()
    num_examples, num_blocked = examples.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    base_model = UrlModel(
        _suffix_counts(examples), num_blocked / max(num_examples, 1), None
    )
    if num_blocked in (0, num_examples):
        return base_model
    # The sample is bounded; one sorted partition makes the fit independent of input partitioning.
    sample = materialize(bounded_sample(examples, max_examples, num_examples))
    featurized = _with_features(sample, base_model, _assign_fold(col("url")))
    ordered = featurized.repartition(1).sortWithinPartitions("url", "label")
    classifier = GBTClassifier(
        maxIter=num_trees, maxDepth=max_depth, stepSize=0.3, seed=42
    )
    trees = classifier.fit(materialize(ordered.select("features", "label")))
    return UrlModel(base_model.suffixes, base_model.block_rate, trees)


def classify_urls(
    df: DataFrame,
    rules: Rules,
    model: UrlModel,
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_probability`` to every row.

    ``rules`` maps a host and path prefix, such as ``example.com/en/``, to ``allow`` or ``block``. A
    rule matches URLs on its host or any subdomain whose path starts with the prefix. The longest
    matching rule wins, with ties going to the longer host. A URL that matches no rule has a null
    ``rule``, and is blocked if the model's probability is at least ``threshold``.

    Pass large rule sets as a DataFrame of ``rule`` and ``verdict`` instead. Rules with a null in
    either column are ignored, and a rule listed with both verdicts resolves to ``block``.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model.
    Long URLs are not truncated, duplicate rows get identical verdicts, empty input gives empty
    output, and existing columns with these names are replaced.
    """
    packed = df.select(struct("*").alias("row"), sanitize_text(url).alias("url"))
    if model.trees is None:
        scored = _with_host_and_path(packed).withColumn(
            "block_probability", lit(model.block_rate)
        )
    else:
        scored = model.trees.transform(_with_features(packed, model, None))
        scored = scored.withColumn(
            "block_probability", vector_to_array("probability")[1]
        )
    model_verdict = when(col("block_probability") >= threshold, "block").otherwise(
        "allow"
    )
    return unpack_row(
        with_matching_rule(
            scored.select("row", "host", "path", "block_probability"), rules
        ),
        df,
        host=col("host"),
        path=col("path"),
        rule=col("fitting.rule"),
        verdict=coalesce("fitting.verdict", model_verdict),
        block_probability=col("block_probability"),
    )


def _with_host_and_path(urls: DataFrame) -> DataFrame:
    return urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )


def _assign_fold(url: Column) -> Column:
    return pmod(crc32(url), lit(SUFFIX_FOLDS)).cast("int")


def _suffix_keys() -> list[Column]:
    suffixes = [
        substring_index("host", ".", -num_labels) for num_labels in HOST_SUFFIX_LABELS
    ]
    suffixes.append(lower(regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1)))
    return [xxhash64(lit(kind), suffix) for kind, suffix in enumerate(suffixes)]


def _suffix_counts(examples: DataFrame) -> LookupTable:
    """Count labelled and blocked URLs per suffix and fold."""
    keyed = _with_host_and_path(examples).select(
        explode(array(_suffix_keys())).alias("key"),
        _assign_fold(col("url")).alias("fold"),
        "label",
    )
    fold_conditions = [col("fold") == fold for fold in range(SUFFIX_FOLDS)]
    counts = keyed.groupBy("key").agg(
        array([count_if(in_fold) for in_fold in fold_conditions]).alias("seen"),
        array(
            [count_if(in_fold & (col("label") == 1)) for in_fold in fold_conditions]
        ).alias("blocked"),
    )
    return LookupTable(counts, 2 * SUFFIX_FOLDS + 7)


def _with_features(
    urls: DataFrame, model: UrlModel, held_out_fold: Column | None
) -> DataFrame:
    def sum_folds(fold_counts: Column) -> Column:
        total = sum((fold_counts[fold] for fold in range(SUFFIX_FOLDS)), lit(0))
        return zeroifnull(
            total if held_out_fold is None else total - fold_counts[held_out_fold]
        )

    urls = with_generator_column(
        _with_host_and_path(urls),
        "characters",
        evaluate_once(sort_array(split("url", ""))),
    )
    features = _lexical_features(
        col("url"), col("host"), col("path"), col("characters")
    )
    for kind, key in enumerate(_suffix_keys()):
        urls = model.suffixes.attach(urls, key, f"suffix_{kind}")
        num_seen, num_blocked = (
            sum_folds(col(f"suffix_{kind}.{name}")) for name in ("seen", "blocked")
        )
        features += [
            num_seen,
            (num_blocked + PRIOR_EXAMPLES * model.block_rate)
            / (num_seen + PRIOR_EXAMPLES),
        ]
    vector = array_to_vector(array([feature.cast("double") for feature in features]))
    return urls.withColumn("features", vector)


def _lexical_features(
    url: Column, host: Column, path: Column, characters: Column
) -> list[Column]:
    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    query = regexp_extract(url, r"\A[^?#]*\?([^#]*)", 1)
    return [
        *(length(part) for part in (url, host, path, query)),
        count_matches(host, r"\."),
        count_matches(path, "/[^/]"),
        count_matches(host, "-"),
        digit_ratio(url),
        digit_ratio(host),
        _entropy(characters),
        count_matches(query, "[^&;]+"),
        count_matches(url, "%[0-9A-Fa-f]{2}"),
    ]


def _entropy(characters: Column) -> Column:
    """Compute Shannon entropy in bits per character from the run lengths of a sorted array."""
    size = F.size(characters)
    run_ends = transform(
        characters,
        lambda char, i: when(~char.eqNullSafe(get(characters, i + 1)), i + 1),
    )

    def add_run(acc: Column, end: Column) -> Column:
        probability = (end - acc["end"]) / size
        return struct(
            end.alias("end"),
            (acc["bits"] - probability * log2(probability)).alias("bits"),
        )

    initial = struct(lit(0).alias("end"), lit(0.0).alias("bits"))
    return aggregate(array_compact(run_ends), initial, add_run)["bits"]
