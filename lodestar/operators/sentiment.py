"""Rule-based lexicon sentiment of short texts, evaluated as array expressions per text.

Each token's valence comes from a supplied lexicon and is adjusted by the
rules of Hutto and Gilbert's VADER: a negation among the three preceding
tokens flips and damps it, a booster just before it strengthens it, an
all-capitals word in mixed-case text is emphasised, and around "but" the
words before count half and the words after one and a half. Exclamation marks
add emphasis. The compound score is ``s / sqrt(s^2 + 15)``.
"""

from __future__ import annotations

import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.functions.text import WHITESPACE_RE, clean_text

NEGATIONS = ["not", "no", "never", "nothing", "nobody", "none", "nowhere", "neither", "nor", "cannot",
             "can't", "don't", "won't", "isn't", "ain't", "wasn't", "aren't", "couldn't", "shouldn't",
             "wouldn't", "doesn't", "didn't", "without"]
BOOSTERS_UP = ["very", "really", "so", "extremely", "totally", "absolutely", "incredibly", "completely",
               "truly", "highly", "most", "more", "deeply"]
BOOSTERS_DOWN = ["barely", "hardly", "slightly", "somewhat", "little", "less", "kind", "sort"]
NEGATION_SCALAR = -0.74
BOOST = 0.293
BOOSTERS = dict.fromkeys(BOOSTERS_UP, BOOST) | dict.fromkeys(BOOSTERS_DOWN, -BOOST)
CAPS_BOOST = 0.733
EXCLAIM = 0.292
ALPHA = 15.0

# A small general-purpose English valence lexicon (scale -4..4), for texts without a lexicon of their own.
DEFAULT_LEXICON = {
    "love": 3.2, "loved": 2.9, "happy": 2.7, "joy": 2.8, "good": 1.9, "great": 3.1, "best": 3.2,
    "beautiful": 2.9, "sweet": 2.0, "smile": 1.5, "dream": 1.0, "hope": 1.9, "free": 2.3, "kiss": 1.8,
    "fun": 2.3, "nice": 1.8, "shine": 1.5, "heaven": 2.2, "win": 2.8, "alive": 1.6, "friend": 2.2,
    "bad": -2.5, "sad": -2.1, "hate": -2.7, "pain": -2.3, "cry": -2.1, "lonely": -2.0, "hurt": -2.4,
    "die": -2.9, "dead": -3.3, "kill": -3.7, "fear": -2.2, "broken": -2.1, "lost": -1.3, "tears": -1.8,
    "wrong": -2.1, "cold": -0.8, "dark": -0.9, "alone": -1.0, "fight": -1.6, "sorry": -0.3, "war": -2.9,
}


def _tok_norm(t: Column) -> Column:
    return F.lower(F.regexp_replace(t, "^\\p{P}+|\\p{P}+$", ""))


def read_lexicon(table: DataFrame) -> dict[str, dict[str, float]]:
    """A lexicon table (``token, role, value``) by role: 'valence', 'booster' and 'negation'. It has one row for each word."""
    out = {"valence": {}, "booster": {}, "negation": {}}
    for r in table.where(F.col("role").isin(*out)).collect():
        out[r["role"]][r["token"]] = r["value"]
    return out


def _value_of(word: Column, values: dict[str, float], parts: int = 64) -> Column:
    """A word's value, 0 if it has none. Maps are searched entry by entry, so there are many small ones."""
    if not values:
        return F.lit(0.0)
    maps = [{} for _ in range(parts)]
    for token, value in values.items():
        maps[zlib.crc32(token.encode()) % parts][token] = float(value)
    table = F.array(*[F.create_map(*[F.lit(x) for item in (m or {"": 0.0}).items() for x in item]) for m in maps])
    return F.coalesce(F.try_element_at(F.get(table, (F.crc32(word) % parts).cast("int")), word), F.lit(0.0))


def with_sentiment(df: DataFrame, text: str, lexicon: dict | None = None, out: str = "s",
                   boosters: dict | None = None, negations: dict | None = None) -> DataFrame:
    """Add a struct column ``out`` (pos, neu, neg, compound) scoring the text column ``text``.

    ``lexicon`` has the valence of words, ``boosters`` what a word adds to the one
    after it, ``negations`` the factor for the three words after one.

    The rules are applied in stages, each a whole-array column computed once,
    so no rule re-evaluates the ones before it.
    """
    lex = DEFAULT_LEXICON if lexicon is None else lexicon
    boosters = BOOSTERS if boosters is None else boosters
    negations = dict.fromkeys(NEGATIONS, NEGATION_SCALAR) if negations is None else negations
    t = F.col(text)
    d = df.withColumn("_raw", F.filter(F.split(t, WHITESPACE_RE), lambda w: w != ""))
    d = d.withColumn("_w", F.transform("_raw", _tok_norm))
    d = d.withColumn("_mixed", t.rlike("\\p{Ll}") & t.rlike("\\p{Lu}"))
    d = d.withColumn("_idx", F.when(F.size("_raw") > 0, F.sequence(F.lit(0), F.size("_raw") - 1))
                     .otherwise(F.array().cast("array<int>")))
    d = d.withColumn("_but", F.array_position("_w", "but") - 1)
    d = d.withColumn("_base", F.transform("_w", lambda w: _value_of(w, lex)))
    d = d.withColumn("_boost", F.transform("_w", lambda w: _value_of(w, boosters)))
    d = d.withColumn("_turn", F.transform("_w", lambda w: _value_of(w, negations)))
    base, raw = F.col("_base"), F.col("_raw")

    def adjusted(i):
        b = F.get(base, i)
        sign = F.signum(b)
        caps = F.col("_mixed") & F.get(raw, i).rlike("^[^\\p{Ll}]*\\p{Lu}[^\\p{Ll}]*$")
        boost = F.when(i > 0, F.get("_boost", i - 1)).otherwise(0.0)
        return b + sign * (F.when(caps, F.lit(CAPS_BOOST)).otherwise(0.0) + boost)

    d = d.withColumn("_v1", F.transform("_idx", adjusted))

    def scaled(i):
        before = F.slice("_turn", F.greatest(i - 2, F.lit(1)), F.least(i, F.lit(3)))
        turned = F.when(i > 0, F.array_min(F.filter(before, lambda x: x != 0)))
        but = F.col("_but")
        factor = (F.coalesce(turned, F.lit(1.0))
                  * F.when((but >= 0) & (i < but), 0.5).when((but >= 0) & (i > but), 1.5).otherwise(1.0))
        return F.get(F.col("_v1"), i) * factor

    d = d.withColumn("_v", F.transform("_idx", scaled))
    d = d.withColumn("_bang", F.least(F.size(F.split(t, "!")) - 1, F.lit(4)).cast("double") * EXCLAIM)
    d = d.withColumn("_sum", F.aggregate("_v", F.lit(0.0), lambda a, v: a + v))
    d = d.withColumn("_pos", F.aggregate("_v", F.lit(0.0), lambda a, v: a + F.when(v > 0, v + 1).otherwise(0.0)))
    d = d.withColumn("_neg", F.aggregate("_v", F.lit(0.0), lambda a, v: a + F.when(v < 0, v - 1).otherwise(0.0)))
    d = d.withColumn("_neu", F.size(F.filter("_v", lambda v: v == 0)).cast("double"))
    bang, tot_s = F.col("_bang"), F.col("_sum")
    d = d.withColumn("_s", tot_s + F.when(tot_s > 0, bang).when(tot_s < 0, -bang).otherwise(0.0))
    pos = F.col("_pos") + F.when(F.col("_pos") > F.abs(F.col("_neg")), bang).otherwise(0.0)
    neg = F.abs(F.col("_neg")) + F.when(F.abs(F.col("_neg")) > F.col("_pos"), bang).otherwise(0.0)
    d = d.withColumn("_p2", pos).withColumn("_n2", neg)
    tot = F.col("_p2") + F.col("_n2") + F.col("_neu")
    sc = F.col("_s")
    res = F.when(t.isNull(), F.lit(None)).otherwise(F.struct(
        F.when(tot > 0, F.col("_p2") / tot).otherwise(0.0).alias("pos"),
        F.when(tot > 0, F.col("_neu") / tot).otherwise(1.0).alias("neu"),
        F.when(tot > 0, F.col("_n2") / tot).otherwise(0.0).alias("neg"),
        (sc / F.sqrt(sc * sc + ALPHA)).alias("compound")))
    tmp = ["_boost", "_turn", "_raw", "_w", "_mixed", "_idx", "_but", "_base", "_v1", "_v", "_bang", "_sum", "_pos", "_neg", "_neu",
           "_s", "_p2", "_n2"]
    return d.withColumn(out, res).drop(*tmp)


def with_table_sentiment(df: DataFrame, text: str, words: DataFrame) -> DataFrame:
    """:func:`with_sentiment` by a lexicon table."""
    lexicon = read_lexicon(words)
    return with_sentiment(df, text, lexicon["valence"], "s", lexicon["booster"], lexicon["negation"])


def sentiment_scores(lyrics: DataFrame, words: DataFrame) -> DataFrame:
    """Per distinct lyrics row with text: positive, neutral, negative shares and compound score by a lexicon table."""
    lyr = lyrics.dropDuplicates().where(F.col("lyrics").isNotNull()).withColumn("_clean", clean_text("lyrics"))
    return with_table_sentiment(lyr, "_clean", words).select(
        "track_name", "artist_name", "s.pos", "s.neu", "s.neg", "s.compound")


def sentiment_mix(scores: DataFrame, cut: float = 0.5) -> DataFrame:
    """'Pos' above ``cut``, 'Neg' below ``-cut``, otherwise 'Neu': counts and shares."""
    label = F.when(F.col("compound") > cut, "Pos").when(F.col("compound") < -cut, "Neg").otherwise("Neu")
    counts = scores.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("lyrics"))
    total = scores.count()
    return counts.select("label", "lyrics", (F.col("lyrics") / F.lit(float(max(total, 1)))).alias("share"))
