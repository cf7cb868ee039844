"""Detect benchmark contamination in training documents using only built-in Spark functions.

1. A window is a span of a document's words with the same length as some benchmark item. Windows
   with too few benchmark shingles to reach the threshold are pruned, with no loss of recall.
2. Windows and items get a 64-bit SimHash of their weighted shingles (Charikar, 2002).
3. Fingerprints are split into blocks. Two that differ in at most ``radius`` bits differ in at most
   ``radius // blocks`` bits of some block, so an index of the items' blocks and their bit-flipped
   variants finds every such pair with an equi-join (Norouzi, Punjani and Fleet, 2012).
4. Candidate pairs are verified with the exact weighted Jaccard similarity of their shingles.
5. One changed word or missing line takes a short item below the threshold, so its excerpts are
   searched as separate passages. They must match exactly, which only needs an equi-join on hashes.
"""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    inline_outer,
    least,
    lit,
    posexplode,
    reverse,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from ratewright.llm.documents import (
    DOC_KEY,
    lookup_texts,
    select_keyed_texts,
    unwrap_rows,
    join_sparse_results,
    words,
)
from ratewright.llm.workspace import Workspace, checkpoint_to_table
from ratewright.operators.frames import union_all

_FINGERPRINT_BITS = 64
# Weight of a shingle found in at most one item. Shingles shared by n items are scaled by 1/sqrt(n).
_MAX_SHINGLE_WEIGHT = 100


@dataclass(frozen=True)
class ContaminationConfig:
    """Match criteria and search parameters for contamination detection.

    At a similarity of 0.8, fingerprints differ in 10 bits on average, and in more than 17 for about
    1 pair in 200. A table derived from the benchmark is broadcast if it has at most
    ``max_broadcast_rows`` narrow rows, and shuffled otherwise.

    An excerpt is a span of half an item's words, clamped between ``min_excerpt_words`` and
    ``max_excerpt_words``. It may skip one line. A single line, or the item minus one line, that is
    shorter than this span also counts as an excerpt if it has at least ``min_excerpt_words`` words.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    radius: int = 17
    blocks: int = 6
    max_broadcast_rows: int = 4_000_000
    min_excerpt_words: int = 8
    max_excerpt_words: int = 13

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("threshold must be above 0 and at most 1")
        if not 2 <= self.blocks <= _FINGERPRINT_BITS or self.radius < 0:
            raise ValueError(
                f"blocks must be from 2 to {_FINGERPRINT_BITS}, and radius not negative"
            )
        if not 1 <= self.min_excerpt_words <= self.max_excerpt_words:
            raise ValueError("min_excerpt_words must be from 1 to max_excerpt_words")

    def sized(self, df: DataFrame) -> DataFrame:
        return df.hint(
            "broadcast" if df.count() <= self.max_broadcast_rows else "merge"
        )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return one row per document and matched ``item_id``, with the best matching window.

    ``first_word`` is zero-based, ``distance`` is the Hamming distance and ``similarity`` is weighted
    Jaccard. Case, punctuation and whitespace are ignored. Shingles shared by many items, such as
    those of a common instruction, are down-weighted. An item shorter than a shingle must match
    exactly, and a null or empty item never matches. Items with duplicate or null ids are all searched.

    If only an excerpt matches, the row is marked ``partial`` and has that excerpt's distance of 0
    and similarity of 1. Excerpts whose shingles are mostly shared by several items are ignored.
    """
    with Workspace() as workspace:
        items = benchmark.select("item_id", words(col("text")).alias("words"))
        items = _with_passage_key(
            items.withColumn("length", size("words")).filter("length > 0")
        )
        items = workspace.store(items.distinct(), "items")
        item_shingles = workspace.store(
            _benchmark_shingle_weights(items, config), "known-shingles"
        )
        weights = config.sized(
            workspace.store(
                item_shingles.select("shingle", "weight").distinct(), "weights"
            )
        )

        excerpts = workspace.store(_extract_excerpts(benchmark, config), "excerpts")
        excerpts = workspace.store(
            _filter_distinctive_excerpts(excerpts, weights, config),
            "distinctive-excerpts",
        )
        target_shingles = (
            df.select("shingle", "length")
            for df in (item_shingles, _explode_passage_shingles(excerpts, config))
        )
        target_shingles = workspace.store(
            union_all(target_shingles).distinct(), "wanted-shingles"
        )

        texts = select_keyed_texts(docs)
        starts = workspace.store(
            _candidate_window_starts(texts, target_shingles, config), "window-starts"
        )
        windows = workspace.store(
            _with_passage_key(_extract_windows(texts, starts)), "windows"
        )

        item_bags = workspace.store(
            _weighted_shingle_bags(items, weights, config), "item-shingles"
        )
        item_length_windows = windows.join(
            broadcast(items.select("length").distinct()), "length"
        )
        window_bags = workspace.store(
            _weighted_shingle_bags(item_length_windows, weights, config),
            "window-shingles",
        )
        index = build_hamming_index(
            workspace.store(_compute_simhash(item_bags), "item-fingerprints"), config
        )
        candidates = join_within_hamming_radius(
            _compute_simhash(window_bags), config.sized(index), config
        )
        matches = _verify_candidates(candidates, window_bags, item_bags, config)

        item_matches = matches.join(
            items.selectExpr("passage AS item", "item_id"), "item"
        )
        full_matches = item_matches.selectExpr(
            "passage", "item_id", "false AS partial", "distance", "similarity"
        )
        partial_matches = excerpts.select(
            "passage", "item_id", lit(True), lit(0), lit(1.0)
        )
        item_matches, loss = full_matches.union(partial_matches).hint("merge"), (
            -col("similarity")
        ).alias("loss")
        best = F.min(struct("partial", loss, "first_word", "distance"))
        best_matches = (
            windows.join(item_matches, "passage")
            .groupBy(*DOC_KEY, "item_id")
            .agg(best.alias("best"))
        )
        similarity = (-col("best.loss")).alias("similarity")
        match_columns = "best.first_word", "best.distance", similarity, "best.partial"
        return checkpoint_to_table(
            best_matches.select(*DOC_KEY, "item_id", *match_columns), "leaks"
        )


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a ``contaminated`` flag, the match count ``n_items`` and the best ``similarity`` to each row.

    Clean documents, including null or empty ones, get 0 for both metrics. See ``find_contamination``
    for the match criteria, and the ``documents`` module for other edge cases.
    """
    matches_by_doc = find_contamination(docs, benchmark, config).groupBy(*DOC_KEY)
    match_stats = matches_by_doc.agg(
        count("*").alias("n_items"), F.max("similarity").alias("similarity")
    )
    return unwrap_rows(
        join_sparse_results(docs, checkpoint_to_table(match_stats, "contaminated")),
        contaminated=col("n_items").isNotNull(),
        n_items=coalesce("n_items", lit(0)),
        similarity=coalesce("similarity", lit(0.0)),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Return the rows for which ``find_contamination`` finds no match, unchanged."""
    matches = find_contamination(docs, benchmark, config).select(*DOC_KEY, "similarity")
    return unwrap_rows(
        join_sparse_results(docs, matches).filter(col("similarity").isNull())
    )


def build_hamming_index(
    fingerprints: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Index each fingerprint row, as the struct ``item``, by its blocks and their bit-flipped variants."""
    max_flips = config.radius // config.blocks
    widths = [high - low for low, high in _block_bounds(config)]
    masks = [
        sum(1 << bit for bit in bits)
        for n_flips in range(max_flips + 1)
        for bits in combinations(range(max(widths)), n_flips)
    ]
    blocks = fingerprints.select(
        struct("*").alias("item"), "length", _explode_fingerprint_blocks(config)
    )
    variants = blocks.withColumn("mask", explode(lit(masks)))
    mask_fits_block = col("mask") < get(
        lit([1 << width for width in widths]), col("block")
    )
    bits = col("bits").bitwiseXOR(col("mask")).alias("bits")
    return variants.filter(mask_fits_block).select("length", "block", bits, "item")


def join_within_hamming_radius(
    fingerprints: DataFrame, index: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join each row to every ``item`` of the same ``length`` within the radius, adding ``distance``."""
    probes = fingerprints.select("*", _explode_fingerprint_blocks(config))
    distance = bit_count(col("fingerprint").bitwiseXOR(col("item.fingerprint")))
    candidates = probes.join(index, ["length", "block", "bits"]).withColumn(
        "distance", distance
    )
    return (
        candidates.filter(col("distance") <= config.radius)
        .drop("block", "bits")
        .distinct()
    )


def _block_bounds(config: ContaminationConfig) -> list[tuple[int, int]]:
    return list(
        pairwise(
            _FINGERPRINT_BITS * block // config.blocks
            for block in range(config.blocks + 1)
        )
    )


def _explode_fingerprint_blocks(config: ContaminationConfig) -> Column:
    values = [
        shiftrightunsigned("fingerprint", low).bitwiseAND((1 << high - low) - 1)
        for low, high in _block_bounds(config)
    ]
    return posexplode(array(*values)).alias("block", "bits")


def _with_passage_key(df: DataFrame) -> DataFrame:
    """Add a content hash key, so that passages shared by many documents are fingerprinted once."""
    return df.withColumn("passage", xxhash64("length", "words"))


def _explode_passage_shingles(
    passages: DataFrame, config: ContaminationConfig
) -> DataFrame:
    width = least("length", lit(config.shingle_words))
    starts = sequence(lit(1), greatest(size("words") - width + 1, lit(1)))
    hashes = transform(starts, lambda start: xxhash64(F.slice("words", start, width)))
    unique_passages = (
        passages.select("passage", "length", "words").repartition("passage").distinct()
    )
    return unique_passages.select("passage", "length", explode(hashes).alias("shingle"))


def _benchmark_shingle_weights(
    items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each benchmark ``shingle`` with its ``weight``, one row per item ``length`` it occurs in."""
    by_shingle = _explode_passage_shingles(items, config).distinct().groupBy("shingle")
    weight = ceil(_MAX_SHINGLE_WEIGHT / sqrt(count("*"))).alias("weight")
    weighted = by_shingle.agg(weight, collect_set("length").alias("lengths"))
    return weighted.select("shingle", "weight", explode("lengths").alias("length"))


def _extract_excerpts(benchmark: DataFrame, config: ContaminationConfig) -> DataFrame:
    """Extract the excerpts defined by ``ContaminationConfig``, as passages with their ``item_id``."""
    lines, width = col("lines"), col("width")

    def get_surrounding_words(_line: Column, index: Column) -> Column:
        before = reverse(flatten(F.slice(lines, 1, index)))
        after = flatten(F.slice(lines, index + 2, size(lines)))
        return concat(reverse(F.slice(before, 1, width)), F.slice(after, 1, width))

    half_length = greatest(
        (size(flatten(lines)) / 2).cast("int"), lit(config.min_excerpt_words)
    )
    items = benchmark.select(
        "item_id", transform(split("text", "\n"), words).alias("lines")
    )
    items = items.withColumn("width", least(half_length, lit(config.max_excerpt_words)))
    segment = explode(
        concat(array(flatten(lines)), lines, transform(lines, get_surrounding_words))
    )
    segments = items.select("item_id", "width", segment.alias("words"))
    segments = segments.withColumn("length", least(width, size("words")))
    spans = segments.filter(col("length") >= config.min_excerpt_words).withColumn(
        "start", explode(sequence(lit(1), size("words") - col("length") + 1))
    )
    excerpt_words = F.slice("words", col("start"), col("length")).alias("words")
    return _with_passage_key(
        spans.select("item_id", "length", excerpt_words)
    ).distinct()


def _filter_distinctive_excerpts(
    excerpts: DataFrame, weights: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Keep the excerpts in which at most half of the shingles are shared by several items."""
    weighted = _explode_passage_shingles(excerpts, config).join(
        weights, "shingle", "left"
    )
    is_distinctive = 2 * count_if(col("weight") < _MAX_SHINGLE_WEIGHT) <= count("*")
    passages = (
        weighted.groupBy("passage").agg(is_distinctive.alias("own")).filter("own")
    )
    return excerpts.join(passages, "passage", "left_semi")


def _candidate_window_starts(
    texts: DataFrame, target_shingles: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Return each document's ``ranges`` of start positions whose windows have enough target shingles.

    Shingles absent from the benchmark have the maximum weight, so a window that reaches the
    threshold by weight also has at least that fraction of target shingles by count.
    """
    width = least("length", lit(config.shingle_words))
    widths = [row[0] for row in target_shingles.select(width).distinct().collect()] or [
        config.shingle_words
    ]
    shingles = union_all(
        _explode_document_shingles(texts, shingle_width) for shingle_width in widths
    )
    hits = shingles.join(
        config.sized(target_shingles.select("shingle", "length")), "shingle"
    )
    hits = hits.groupBy(*DOC_KEY, "n_words", "length").agg(
        sort_array(collect_set("position")).alias("hits")
    )

    window_words = least("length", "n_words")
    n_shingles = window_words - width + 1
    min_hits = greatest(floor(n_shingles * config.threshold), lit(1)).cast("int")
    index = col("index")
    after_previous_hit = coalesce(get("hits", index - 1) + 1, lit(0))
    last_required_hit = get("hits", index + min_hits - 1)
    ranges = hits.select("*", posexplode("hits").alias("index", "hit")).select(
        *DOC_KEY,
        "length",
        when(
            last_required_hit >= 0,
            greatest(after_previous_hit, last_required_hit - n_shingles + 1),
        ).alias("low"),
        least("hit", col("n_words") - window_words).alias("high"),
    )
    range_list = collect_list(struct("length", "low", "high")).alias("ranges")
    return ranges.filter("low <= high").groupBy(*DOC_KEY).agg(range_list)


def _explode_document_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Compute the same hashes as ``_explode_passage_shingles``, in a form that supports codegen."""
    tokenized = texts.select(*DOC_KEY, words(col("text")).alias("words"))
    last_start = size("words") - width
    positions = explode(when(last_start >= 0, sequence(lit(0), last_start)))
    ngram = (get("words", col("position") + shift) for shift in range(width))
    return tokenized.withColumn("position", positions).select(
        *DOC_KEY,
        size("words").alias("n_words"),
        "position",
        xxhash64(*ngram).alias("shingle"),
    )


def _extract_windows(texts: DataFrame, starts: DataFrame) -> DataFrame:
    """Extract the ``words`` of each window. A document shorter than the item is a single window."""
    tokenized = lookup_texts(texts, starts).withColumn("words", words(col("text")))
    ranges = tokenized.select(*DOC_KEY, "words", inline_outer("ranges"))
    windows = ranges.withColumn("first_word", explode(sequence("low", "high")))
    window_words = F.slice("words", col("first_word") + 1, col("length")).alias("words")
    return windows.select(*DOC_KEY, "first_word", "length", window_words)


def _weighted_shingle_bags(
    passages: DataFrame, weights: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Build each passage's ``bag`` of distinct shingles, weighted by rarity times occurrence count."""
    weighted = _explode_passage_shingles(passages, config).join(
        weights, "shingle", "left"
    )
    weight = F.sum(coalesce("weight", lit(_MAX_SHINGLE_WEIGHT))).alias("weight")
    shingles = weighted.groupBy("passage", "length", "shingle").agg(weight)
    bag = collect_list(struct("shingle", "weight")).alias("bag")
    return shingles.groupBy("passage", "length").agg(bag)


def _compute_simhash(bags: DataFrame) -> DataFrame:
    """Compute each ``fingerprint``, setting the bits backed by over half of the ``total`` weight."""
    bit_weights = [
        expr(f"sum(weight * getbit(shingle, {bit})) AS for_{bit}")
        for bit in range(_FINGERPRINT_BITS)
    ]
    fingerprint_sql = " | ".join(
        f"shiftleft(bigint(2 * for_{bit} > total), {bit})"
        for bit in range(_FINGERPRINT_BITS)
    )
    shingles = bags.select("passage", "length", inline("bag"))
    weight_sums = shingles.groupBy("passage", "length").agg(
        F.sum("weight").alias("total"), *bit_weights
    )
    return weight_sums.select(
        "passage", "length", "total", expr(fingerprint_sql).alias("fingerprint")
    )


def _verify_candidates(
    candidates: DataFrame,
    window_bags: DataFrame,
    item_bags: DataFrame,
    config: ContaminationConfig,
) -> DataFrame:
    combined_weight = (col("total") + col("item.total")).alias("both")
    pairs = candidates.select(
        "passage", col("item.passage").alias("item"), "distance", combined_weight
    )
    window_shingles = pairs.join(window_bags.hint("merge"), "passage").select(
        *pairs.columns, inline("bag")
    )
    item_shingles = item_bags.select(
        col("passage").alias("item"), inline("bag").alias("shingle", "due")
    )
    shared_shingles = window_shingles.join(
        config.sized(item_shingles), ["item", "shingle"]
    )
    intersection_weight = F.sum(least("weight", "due"))
    scored = shared_shingles.groupBy(*pairs.columns).agg(
        (intersection_weight / (col("both") - intersection_weight)).alias("similarity")
    )
    return scored.filter(col("similarity") >= config.threshold)
