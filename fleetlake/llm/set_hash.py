"""Document fingerprints: a homomorphic hash of a text's multiset of paragraphs.

Every paragraph is hashed to a wide vector of bits, and a text's fingerprint is the sum
of these vectors, each lane modulo a power of two.  So the order of paragraphs doesn't
matter, and a paragraph can be added to or taken out of a fingerprint without its text.
Sentences count as paragraphs too, so that a long paragraph with one edit still
resembles itself.

Only built-in Spark functions are used.  A fingerprint is an array of longs: the number
of hashed parts, then the lanes, two to a long.  A lane counts to 2^30, so it can only
wrap in a text of more parts than that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

#: Bits between two lanes of a long; the highest bit of each keeps carries apart.
LANE = 31
LANES_PER_LONG = 2
#: Independent 64-bit hashes of each part; each fills ``LANE`` longs.
HASHES = 2
#: One set bit at the bottom of every lane, and all bits of every lane but the highest.
ONES = sum(1 << LANE * k for k in range(LANES_PER_LONG))
FULL = ONES * ((1 << LANE - 1) - 1)


def parts(text: Column) -> Column:
    """A text's lines, and the sentences in them."""
    return F.concat(F.split(text, "\n"), F.regexp_extract_all(text, F.lit("[^.\\n]+\\.*"), F.lit(0)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text; a null text is an empty one."""
    hashes = F.transform(parts(F.coalesce(text, F.lit(""))), lambda part: F.xxhash64(part))

    def lanes(own: Column) -> Column:
        add = lambda bit: lambda acc, h: (acc + F.shiftright(h, bit).bitwiseAND(F.lit(ONES))).bitwiseAND(F.lit(FULL))
        return F.array(*(F.aggregate(own, F.lit(0).cast("long"), add(bit)) for bit in range(LANE)))

    again = lambda seed: lambda h: F.xxhash64(h, F.lit(seed))
    # A lambda's variable is worked out once, however often it is used.
    more = lambda own: [F.transform(own, again(seed)) for seed in range(1, HASHES)]
    summed = lambda own: F.concat(F.array(F.size(own).cast("long")), *(
        F.flatten(F.transform(F.array(h), lanes)) for h in [own, *more(own)]))
    return F.get(F.transform(F.array(hashes), summed), 0)


def combine(a: Column, b: Column, sign: int = 1) -> Column:
    """The fingerprint of both multisets together, or of ``a`` without ``b`` if ``sign`` is -1."""
    # For a difference every lane borrows from its own highest bit.
    borrow = F.lit(0 if sign > 0 else ONES << LANE - 1)
    lanes = F.zip_with(F.slice(a, 2, HASHES * LANE), F.slice(b, 2, HASHES * LANE),
                       lambda x, y: (x + borrow + sign * y).bitwiseAND(F.lit(FULL)))
    return F.concat(F.array(F.get(a, 0) + sign * F.get(b, 0)), lanes)


def likeness(a: Column, b: Column) -> Column:
    """About the cosine of two texts' multisets of paragraphs, from 0 to 1; 1 if they are equal."""

    def signed(vector: Column) -> Column:
        # Each lane counts the parts with a set bit: as many as not, if nothing is in common.
        lane = lambda packed, k: F.shiftright(packed, LANE * k).bitwiseAND(F.lit((1 << LANE - 1) - 1))
        unpacked = lambda packed: F.array(*(lane(packed, k) for k in range(LANES_PER_LONG)))
        return F.transform(F.flatten(F.transform(F.slice(vector, 2, HASHES * LANE), unpacked)), lambda c: 2.0 * c - F.get(vector, 0))

    zero = F.struct(F.lit(0.0).alias("ab"), F.lit(0.0).alias("aa"), F.lit(0.0).alias("bb"))
    add = lambda acc, p: F.struct((acc["ab"] + p["x"] * p["y"]).alias("ab"), (acc["aa"] + p["x"] * p["x"]).alias("aa"),
                                  (acc["bb"] + p["y"] * p["y"]).alias("bb"))
    pairs = F.zip_with(signed(a), signed(b), lambda x, y: F.struct(x.alias("x"), y.alias("y")))
    cosine = lambda s: F.when((s["aa"] > 0) & (s["bb"] > 0), s["ab"] / F.sqrt(s["aa"] * s["bb"])).otherwise(0.0)
    return F.when(a == b, 1.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.aggregate(pairs, zero, add, cosine))))


def as_text(vector: Column) -> Column:
    """A fingerprint as hexadecimal digits."""
    return F.array_join(F.transform(vector, lambda x: F.hex(x)), "-")


def with_next(documents: DataFrame, partitions: int) -> DataFrame:
    """Adds ``next_text``, that of the document with the next higher ``doc_id``; the first one's after the last.

    Documents are dealt into blocks of neighbouring ids, and the first document of each
    block also goes to the block before it, so no task sees more than a block and texts
    are shuffled once.  That copy is marked ``halo``.  Null ids come before all others;
    equal ids are ordered by their texts.
    """
    blocks = max(1, partitions)
    bounds = documents.agg(F.percentile_approx("doc_id", [i / blocks for i in range(1, blocks)] or [0.5], 100 * blocks)).first()[0]
    bounds = sorted(set(bounds or []))
    # Two steps of about the square root of the number of bounds find an id's block.
    width = int(len(bounds) ** 0.5) + 1
    groups = [bounds[i:i + width] for i in range(0, len(bounds), width)]
    longs = lambda values: F.array(*(F.lit(v).cast("long") for v in values)) if values else F.array().cast("array<long>")
    at_most = lambda values: F.size(F.filter(values, lambda b: b <= F.col("doc_id")))
    group = at_most(longs([g[0] for g in groups[1:]]))
    block = F.when(F.col("doc_id").isNull(), 0).otherwise(
        group * width + at_most(F.get(F.array(*(longs(g) for g in groups)), group)) if groups else 0)
    documents = documents.withColumn("block", block)
    first = {r["block"]: r["first"] for r in documents.groupBy("block").agg(F.min("doc_id").alias("first")).collect()}
    order = sorted(b for b, f in first.items() if f is not None)
    before = dict(zip(order, [order[-1:] and order[-1], *order]))
    size = max(order, default=0) + 1
    starts = longs([first.get(b) for b in range(size)])
    earlier = longs([before.get(b) for b in range(size)])
    is_first = F.coalesce(F.col("doc_id") == F.get(starts, F.col("block")), F.lit(False))
    own = F.struct(F.col("block").cast("long").alias("block"), F.lit(False).alias("halo"))
    copy = F.struct(F.get(earlier, F.col("block")).alias("block"), F.lit(True).alias("halo"))
    dealt = documents.withColumn("place", F.explode(F.when(is_first, F.array(own, copy)).otherwise(F.array(own))))
    dealt = dealt.drop("block").select("*", "place.*").drop("place")
    return dealt.withColumn("next_text", F.lead("text").over(in_order()))


def in_order() -> W:
    return W.partitionBy("block").orderBy("halo", "doc_id", "text")


def compare_edited(documents: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of the text with its second half replaced.

    The last ``floor(n_chars / 2)`` characters give way to as many from the start of the
    next document (or all it has).  ``near_edited`` and ``near_next`` are the likeness of
    the text's fingerprint to the edited text's and to the next document's.
    """
    documents = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    df = with_next(documents, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    df = df.withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    df = df.withColumn("edited", edited)
    df = df.select("doc_id", "block", "halo", "text", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                   fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"))
    df = df.withColumn("next", F.lead("own").over(in_order())).filter("NOT halo")
    return df.select("doc_id", "n_chars", "edited_sha256", as_text(F.col("own")).alias("fingerprint"),
                     as_text(F.col("changed")).alias("edited_fingerprint"),
                     likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                     likeness(F.col("own"), F.col("next")).alias("near_next"))
