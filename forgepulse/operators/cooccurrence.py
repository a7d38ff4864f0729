"""Find groups of frequently co-occurring words, such as technology stacks and stock phrases.

Two words are linked if their repository sets meet minimum overlap and Jaccard thresholds. This is
an exact similarity join, with five optimisations to avoid pairing all words of every description:

* Text deduplication: descriptions with the same word set collapse into one weighted text, so
  templated descriptions add no cost.
* Word deduplication: words that occur in exactly the same texts have the same links, so the first
  one (``first_twin``) represents them all.
* Length filter: linked words have similar frequencies, so a word is compared only with words in
  the same or adjacent frequency bands.
* Prefix filter: a word's longest texts cover too few of its repositories to form a link on their
  own. They are skipped during candidate generation and looked up later for the surviving pairs.
  Texts of equal length are hashed into tiers so that the prefix can also end between them.
* Bitmap filter: each word has a bitmap of its texts. The Hamming distance between two bitmaps is a
  lower bound on the number of differing texts, which prunes most rare-word pairs during the join.

Pair generation for a long text is split across several tasks to limit skew.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forgepulse.functions.aggregates import bitmask_agg
from forgepulse.functions.text import tokenize_description
from forgepulse.operators.graphs import connected_components
from forgepulse.workspace import broadcast_if_small, materialize

TIERS_PER_LENGTH = 64
BITMAPS = ("bitmap_0", "bitmap_1")
PARTNERS_PER_BLOCK = 128


def find_word_groups(
    repos: DataFrame, min_repos: int = 3, min_share: float = 0.25
) -> DataFrame:
    """Return each linked word with its group's first word and size, given one row per repo."""
    occurrences = _explode_word_occurrences(repos)
    profiles = broadcast_if_small(
        _build_word_profiles(occurrences, min_repos, min_share)
    )
    is_canonical = F.col("word") == F.col("first_twin")
    links = _find_linked_pairs(
        materialize(occurrences.join(profiles.where(is_canonical), "word")),
        min_repos,
        min_share,
    )
    equivalent_pairs = profiles.where(~is_canonical).select("word", "first_twin")
    members = connected_components(links.union(equivalent_pairs)).toDF(
        "word", "group_word"
    )
    group_sizes = members.groupBy("group_word").agg(F.count("*").alias("group_size"))
    return (
        members.join(profiles, "word")
        .join(broadcast_if_small(group_sizes), "group_word")
        .select("word", "group_word", "group_size", "repo_count")
    )


def _explode_word_occurrences(repos: DataFrame) -> DataFrame:
    """Explode each distinct word set into ``text_id, weight, length, tier, word`` rows."""
    word_set = F.sort_array(
        F.array_distinct(tokenize_description("description"))
    ).alias("words")
    texts = repos.groupBy(word_set).agg(F.count("*").alias("weight"))
    texts = materialize(texts.withColumn("text_id", F.monotonically_increasing_id()))
    length = F.size("words").alias("length")
    tier = (
        length * TIERS_PER_LENGTH + F.pmod(F.hash("words"), TIERS_PER_LENGTH)
    ).alias("tier")
    texts = texts.select("text_id", "weight", length, tier, "words")
    return texts.select(
        "text_id", "weight", "length", "tier", F.explode("words").alias("word")
    )


def _build_word_profiles(
    uses: DataFrame, min_repos: int, min_share: float
) -> DataFrame:
    """Compute ``repo_count``, ``reach`` and ``first_twin`` for each word that could be linked.

    ``reach`` is the last tier of the word's prefix. Only ``beyond_reach`` repositories use the
    word in higher tiers, fewer than any link requires, so every link occurs within the prefix.
    Words with identical text sets are detected by a 128-bit fingerprint; they share a text, which
    bounds their number.
    """
    word_window = Window.partitionBy("word")
    hashes = {
        name: F.xxhash64(F.lit(name), "text_id") for name in ("high_bits", "low_bits")
    }
    bit = F.pmod(F.xxhash64("text_id"), 64 * len(BITMAPS))
    bits = {
        name: F.when(F.floor(bit / 64) == n, bit % 64) for n, name in enumerate(BITMAPS)
    }
    tiers = uses.groupBy("word", "tier").agg(
        F.sum("weight").alias("repos"),
        *(F.bit_xor(value).alias(name) for name, value in hashes.items()),
        *(
            F.coalesce(bitmask_agg(value), F.lit(0)).alias(name)
            for name, value in bits.items()
        ),
    )
    tiers = tiers.withColumns(
        {
            "repo_count": F.sum("repos").over(word_window),
            "fingerprint": F.struct(
                *(F.bit_xor(name).over(word_window) for name in hashes)
            ),
            "longer": F.sum("repos").over(word_window.orderBy(F.desc("tier")))
            - F.col("repos"),
            **{name: F.bit_or(name).over(word_window) for name in BITMAPS},
        }
    )
    min_overlap = F.greatest(F.lit(min_repos), F.col("repo_count") * min_share)
    return (
        tiers.where(
            (F.col("repo_count") >= min_repos) & (F.col("longer") < min_overlap)
        )
        .groupBy("word", "repo_count", "fingerprint", *BITMAPS)
        .agg(F.min("tier").alias("reach"), F.max("longer").alias("beyond_reach"))
        .withColumn("first_twin", F.min("word").over(Window.partitionBy("fingerprint")))
        .drop("fingerprint")
    )


def _meets_link_threshold(shared: Column, min_repos: int, min_share: float) -> Column:
    """Check whether an overlap of ``shared`` repositories links profiles ``a`` and ``b``."""
    union_size = F.col("a.repo_count") + F.col("b.repo_count") - shared
    return (shared >= min_repos) & (shared >= union_size * min_share)


def _pair_rows(uses: DataFrame, min_repos: int, min_share: float) -> DataFrame:
    """Generate candidate profile pairs ``a, b``, one row per text in both words' prefixes.

    ``a`` is the word with the lower ``reach``.
    """
    profile = F.struct("reach", "word", "repo_count", "beyond_reach", *BITMAPS)
    band_bits = max(1, math.ceil(math.log2(1 / min_share)))
    band = F.floor(F.length(F.bin("repo_count")) / band_bits)
    n_blocks = F.ceil(F.col("length") / PARTNERS_PER_BLOCK)
    prefix = uses.where(F.col("tier") <= F.col("reach"))
    probes = prefix.withColumn("band", F.explode(F.sequence(band - 1, band + 1)))
    probes = probes.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    partners = prefix.withColumns(
        {"band": band, "block": F.pmod(F.xxhash64("word"), n_blocks)}
    )
    # Small inputs can produce many pairs, so AQE must not coalesce these partitions.
    n_partitions = int(uses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["text_id", "band", "block"]
    probes = probes.select(*join_keys, "weight", profile.alias("a")).repartition(
        n_partitions, *join_keys
    )
    counts = F.col("a.repo_count"), F.col("b.repo_count")
    hamming_distance = sum(
        F.bit_count(F.col(f"a.{name}").bitwiseXOR(F.col(f"b.{name}")))
        for name in BITMAPS
    )
    max_overlap = F.least(*counts, (sum(counts) - hamming_distance) / 2)
    pairs = probes.join(partners.select(*join_keys, profile.alias("b")), join_keys)
    return pairs.where(
        (F.col("a") < F.col("b"))
        & _meets_link_threshold(max_overlap, min_repos, min_share)
    )


def _find_linked_pairs(uses: DataFrame, min_repos: int, min_share: float) -> DataFrame:
    """Return the linked word pairs, given word occurrences joined with their profiles."""
    is_link = partial(_meets_link_threshold, min_repos=min_repos, min_share=min_share)
    candidates = _pair_rows(uses, min_repos, min_share).groupBy("a", "b")
    max_overlap = F.col("shared") + F.col("a.beyond_reach")
    pairs = materialize(
        candidates.agg(F.sum("weight").alias("shared")).where(is_link(max_overlap))
    )
    suffix = uses.where(F.col("tier") > F.col("reach")).select(
        "word", "text_id", "weight"
    )
    suffix_overlap = (
        pairs.withColumn("word", F.col("a.word"))
        .join(suffix, "word")
        .withColumn("word", F.col("b.word"))
        .join(uses, ["text_id", "word"], "left_semi")
        .select("a", "b", F.col("weight").alias("shared"))
    )
    totals = (
        pairs.unionByName(suffix_overlap)
        .groupBy("a", "b")
        .agg(F.sum("shared").alias("shared"))
    )
    return totals.where(is_link(F.col("shared"))).select(
        "a.word", F.col("b.word").alias("partner")
    )
