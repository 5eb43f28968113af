"""Russian text analysis as Spark column expressions.

Analysis of a text: lowercase it, split it into word tokens numbered
0, 1, 2, ..., drop Russian stop words without renumbering the rest, and
reduce each remaining token to its Snowball Russian stem.  The stemmer is
written as a chain of regular-expression column steps, so it runs inside the
JVM; callers apply it to the distinct vocabulary and join the stems back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Word tokens: runs of letters and digits; a full stop or apostrophe between
# letters and a full stop or comma between digits stay inside the token.
TOKEN_PATTERN = r"[\p{L}\p{N}]+(?:(?:[.'’]\p{L}|[.,]\p{N})[\p{L}\p{N}]*)*"


def russian_stop_words() -> list[str]:
    """The Snowball Russian stop-word list shipped with Spark ML (151 words)."""
    from pyspark.ml.feature import StopWordsRemover

    return list(StopWordsRemover.loadDefaultStopWords("russian"))


def tokenize(text: Column) -> Column:
    """Array of lowercase tokens of ``text`` in order (null text gives null)."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def explode_tokens(df: DataFrame, text_col: str, keep: Sequence[str], pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per token: ``keep`` columns, position and token."""
    return df.select(*keep, F.posexplode(tokenize(F.col(text_col))).alias(pos, token))


def drop_stop_words(tokens: DataFrame, token: str = "token", stop_words: Sequence[str] | None = None) -> DataFrame:
    """Remove stop words; the remaining tokens keep their original positions."""
    words = list(stop_words) if stop_words is not None else russian_stop_words()
    return tokens.where(~F.col(token).isin(words))


# Ending classes of the Snowball Russian stemmer.  Endings in a "1" tuple only
# count after а or я, which stays in the word.
VOWELS = "аеиоуыэюя"
GERUND_1 = ("в", "вши", "вшись")
GERUND_2 = ("ив", "ивши", "ившись", "ыв", "ывши", "ывшись")
REFLEXIVE = ("ся", "сь")
ADJECTIVE = ("ее", "ие", "ые", "ое", "ими", "ыми", "ей", "ий", "ый", "ой", "ем", "им", "ым", "ом", "его", "ого",
             "ему", "ому", "их", "ых", "ую", "юю", "ая", "яя", "ою", "ею")
PARTICIPLE_1 = ("ем", "нн", "вш", "ющ", "щ")
PARTICIPLE_2 = ("ивш", "ывш", "ующ")
VERB_1 = ("ла", "на", "ете", "йте", "ли", "й", "л", "ем", "н", "ло", "но", "ет", "ют", "ны", "ть", "ешь", "нно")
VERB_2 = ("ила", "ыла", "ена", "ейте", "уйте", "ите", "или", "ыли", "ей", "уй", "ил", "ыл", "им", "ым", "ен", "ило",
          "ыло", "ено", "ят", "ует", "уют", "ит", "ыт", "ены", "ить", "ыть", "ишь", "ую", "ю")
NOUN = ("а", "ев", "ов", "ие", "ье", "е", "иями", "ями", "ами", "еи", "ии", "и", "ией", "ей", "ой", "ий", "й", "иям",
        "ям", "ием", "ем", "ам", "ом", "о", "у", "ах", "иях", "ях", "ы", "ь", "ию", "ью", "ю", "ия", "ья", "я")
SUPERLATIVE = ("ейш", "ейше")
DERIVATIONAL = ("ост", "ость")

_V = f"[{VOWELS}]"
_C = f"[^{VOWELS}]"


def _longest_ending(rv: Column, endings: Sequence[str]) -> tuple[Column, Column]:
    """(ending, rest): the longest of ``endings`` that ends ``rv`` ('' when none) and what precedes it."""
    alts = "|".join(sorted(set(endings), key=len, reverse=True))
    pattern = f"^(.*?)({alts})$"
    return F.regexp_extract(rv, pattern, 2), F.regexp_extract(rv, pattern, 1)


def _strip(rv: Column, after_a: Sequence[str], plain: Sequence[str]) -> tuple[Column, Column]:
    """(found, new_rv) for one ending class of the stemmer."""
    ending, rest = _longest_ending(rv, tuple(after_a) + tuple(plain))
    found = (ending != F.lit("")) & (
        ending.isin(list(plain)) | (ending.isin(list(after_a)) if after_a else F.lit(False)) & rest.rlike("[ая]$"))
    return found, F.when(found, rest).otherwise(rv)


def stem_words(df: DataFrame, word: str = "token", out: str = "stem") -> DataFrame:
    """Add ``out`` = Snowball Russian stem of column ``word`` (ё is read as е first).

    Each step is its own projection so the plan stays linear in the number
    of steps.  Words without a Russian vowel come back unchanged.
    """
    w = F.regexp_replace(F.col(word), "ё", "е")
    s = df.withColumn("_w", w)
    pv = F.length(F.regexp_extract(F.col("_w"), f"^{_C}*{_V}", 0))
    p2 = F.length(F.regexp_extract(F.col("_w"), f"^{_C}*{_V}+{_C}{_C}*{_V}+{_C}", 0))
    s = s.withColumn("_pv", F.when(pv == 0, F.length("_w")).otherwise(pv)).withColumn(
        "_p2", F.when(p2 == 0, F.length("_w")).otherwise(p2))
    s = s.withColumn("_pre", F.col("_w").substr(F.lit(1), F.col("_pv"))).withColumn(
        "_rv", F.col("_w").substr(F.col("_pv") + 1, F.length("_w") + 1))
    # Step 1: perfective gerund, or else reflexive then adjectival / verb / noun.
    g_found, g_rv = _strip(F.col("_rv"), GERUND_1, GERUND_2)
    s = s.withColumn("_g", g_found).withColumn("_rv", g_rv)
    _, r_rv = _strip(F.col("_rv"), (), REFLEXIVE)
    s = s.withColumn("_rv", F.when(F.col("_g"), F.col("_rv")).otherwise(r_rv))
    a_found, a_rv = _strip(F.col("_rv"), (), ADJECTIVE)
    s = s.withColumn("_a", ~F.col("_g") & a_found).withColumn("_rv", F.when(F.col("_a"), a_rv).otherwise(F.col("_rv")))
    _, p_rv = _strip(F.col("_rv"), PARTICIPLE_1, PARTICIPLE_2)
    s = s.withColumn("_rv", F.when(F.col("_a"), p_rv).otherwise(F.col("_rv")))
    v_found, v_rv = _strip(F.col("_rv"), VERB_1, VERB_2)
    s = s.withColumn("_v", ~F.col("_g") & ~F.col("_a") & v_found).withColumn(
        "_rv", F.when(F.col("_v"), v_rv).otherwise(F.col("_rv")))
    _, n_rv = _strip(F.col("_rv"), (), NOUN)
    s = s.withColumn("_rv", F.when(~F.col("_g") & ~F.col("_a") & ~F.col("_v"), n_rv).otherwise(F.col("_rv")))
    # Step 2: a final и.
    s = s.withColumn("_rv", F.when(F.col("_rv").endswith("и"), _cut(F.col("_rv"), 1)).otherwise(F.col("_rv")))
    # Step 3: a derivational ending that lies wholly in R2.
    d_end, d_rest = _longest_ending(F.col("_rv"), DERIVATIONAL)
    in_r2 = F.col("_pv") + F.length("_rv") - F.length(d_end) >= F.col("_p2")
    s = s.withColumn("_rv", F.when((d_end != F.lit("")) & in_r2, d_rest).otherwise(F.col("_rv")))
    # Step 4: superlative (then нн -> н), or нн -> н, or a final ь.
    sup_end, sup_rest = _longest_ending(F.col("_rv"), SUPERLATIVE)
    s = s.withColumn("_rv", F.when(sup_end != F.lit(""), sup_rest).otherwise(F.col("_rv")))
    s = s.withColumn("_rv", F.when(F.col("_rv").endswith("нн"), _cut(F.col("_rv"), 1)).when(
        (sup_end == F.lit("")) & F.col("_rv").endswith("ь"), _cut(F.col("_rv"), 1)).otherwise(F.col("_rv")))
    return s.withColumn(out, F.concat(F.col("_pre"), F.col("_rv"))).drop("_w", "_pv", "_p2", "_pre", "_rv", "_g", "_a", "_v")


def _cut(c: Column, n: int) -> Column:
    """``c`` without its last ``n`` characters."""
    return c.substr(F.lit(1), F.length(c) - F.lit(n))
