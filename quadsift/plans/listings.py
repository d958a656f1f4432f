"""Business listings of different pages and websites that describe the same business.

A listing is an entity with a name and a telephone number or an address, its own
or that of the entity it points to.  Values are compared in a plain form:
lower case, no accents, no articles, digits of numbers only.

Equal listings are one record from the start.  Records are compared where they
share a telephone number or a street in one town.  Within such a block they are
sorted by name, and each is compared with the next few, so a block of any size
costs in proportion to its rows.  Records that share a town and a whole name
belong together too, unless they give several numbers or streets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quadsift.functions.literals import literal_text, unescaped, words_of
from quadsift.operators.graphs import connected_components
from quadsift.operators.materialize import require_checkpoint_dir
from quadsift.plans.entities import ADDRESS_LINKS, DIRECTORY_FIELDS
from quadsift.plans.profile import LOCALITY_PREDICATES, POSTAL_PREDICATES, STREET_PREDICATES, VCARD, statement_parts

FIELDS = {
    "name": DIRECTORY_FIELDS["name"],
    "telephone": (*DIRECTORY_FIELDS["telephone"], f"<{VCARD}tel>"),
    "street": STREET_PREDICATES,
    "postal_code": POSTAL_PREDICATES,
    "locality": LOCALITY_PREDICATES,
}
# Records that each record of a block is compared with, next in order of name.
NEIGHBOURS = 8
# Least likeness of two names, from 0 to 1, by what else the listings share.
SAME_TELEPHONE, SAME_STREET = 0.5, 0.6
# Digits from the end of a telephone number that tell it apart; country and trunk codes are written in many ways.
TELEPHONE_DIGITS = 8
# Names longer than this are compared by their words only.
LONGEST_NAME = 200

# Letters with accents by the letter that stands for them.
_ACCENTS = {"a": "àáâãäåāăąæ", "c": "çćč", "d": "ď", "e": "èéêëēėęě", "g": "ğ", "i": "ìíîïīįı", "l": "ł", "n": "ñńň", "o": "òóôõöøōőœ", "r": "ř",
            "s": "śšşß", "t": "ť", "u": "ùúûüūůűų", "y": "ýÿ", "z": "žźż"}
# Words that names are written with and without: articles, "and", and legal forms.
_FILLERS = ("a", "and", "co", "d", "de", "des", "du", "et", "gmbh", "inc", "l", "la", "le", "les", "llc", "ltd", "of", "sa", "sarl", "sas", "the", "und")


def _plain_words(term: str) -> Column:
    accented, plain = "".join(_ACCENTS.values()), "".join(c * len(own) for c, own in _ACCENTS.items())
    words = F.transform(words_of(unescaped(literal_text(term))), lambda w: F.translate(F.regexp_replace(w, r"\p{M}", ""), accented, plain))
    return F.array_except(words, F.array(*map(F.lit, _FILLERS)))


def business_listings(lines: DataFrame) -> DataFrame:
    """``graph``, ``subject``, ``name``, ``telephone``, ``street``, ``postal_code``, ``locality``: values as written.

    What an entity does not state itself is taken from the address that it
    points to on its page.  Of several values the smallest counts.
    """
    least = lambda own: F.array_min(F.collect_set(F.when(F.col("predicate").isin(*own), F.col("object"))))
    rows = statement_parts(lines, where=F.col("predicate").isin(*ADDRESS_LINKS, *(p for own in FIELDS.values() for p in own)), once=False)
    entities = rows.groupBy("graph", "subject").agg(*[least(own).alias(name) for name, own in FIELDS.items()], least(ADDRESS_LINKS).alias("address"))
    entities = entities.checkpoint()
    addresses = entities.select("graph", F.col("subject").alias("address"), *[F.col(c).alias(f"a_{c}") for c in FIELDS])
    found = entities.where("name IS NOT NULL").join(addresses, ["graph", "address"], "left") \
        .select("graph", "subject", "name", *[F.coalesce(c, f"a_{c}").alias(c) for c in list(FIELDS)[1:]])
    return found.where("coalesce(telephone, street, postal_code, locality) IS NOT NULL")


def _likeness(a: str, b: str) -> Column:
    """How alike two names are: by shared words, or by letters to change if they are short enough."""
    x, y = F.col(f"{a}.words"), F.col(f"{b}.words")
    words = F.size(F.array_intersect(x, y)) / F.greatest(F.size(F.array_union(x, y)), F.lit(1))
    p, q = F.col(f"{a}.plain"), F.col(f"{b}.plain")
    longest = F.greatest(F.length(p), F.length(q), F.lit(1))
    return F.greatest(words, F.when(longest <= LONGEST_NAME, 1 - F.levenshtein(p, q) / longest).otherwise(0.0))


def match_business_listings(lines: DataFrame, neighbours: int = NEIGHBOURS) -> DataFrame:
    """``business_listings`` with ``business``, the same for all that describe one business, and ``n_listings``, their number.

    ``business`` is the smallest page and subject among them.  Two listings
    match if they share a telephone number or a street and their names are alike enough.  Listings of
    one town with the same name of two words or more match if they give at most one number
    and one street between them.  Matches are closed over chains.
    """
    require_checkpoint_dir(lines.sparkSession)
    digits = F.regexp_replace(literal_text("telephone"), r"[^0-9]", "")
    listings = business_listings(lines).select(
        "*", _plain_words("name").alias("words"), F.when(F.length(digits) >= TELEPHONE_DIGITS, F.right(digits, F.lit(TELEPHONE_DIGITS))).alias("phone"),
        F.nullif(F.array_join(_plain_words("street"), " "), F.lit("")).alias("road"),
        F.nullif(F.array_join(_plain_words("postal_code"), " "), F.lit("")).alias("code"), F.nullif(F.array_join(_plain_words("locality"), " "), F.lit("")).alias("town"))
    # A common word and a town do not make two listings equal; such a listing is a record of its own.
    vague = (F.size("words") == 0) | ((F.size("words") == 1) & F.col("phone").isNull() & F.col("road").isNull())
    own = F.when(vague, F.struct("graph", "subject"))
    listings = listings.withColumn("plain", F.array_join("words", " ")).withColumn(
        "record", F.md5(F.to_json(F.struct("plain", "phone", "road", "code", "town", own.alias("own"))))).checkpoint()
    facts = ["record", "plain", "words", "phone", "road", "code", "town"]
    records = listings.where("plain <> ''").select(*facts).distinct()

    keys = F.array_compact(F.array(F.concat(F.lit("telephone "), "phone"), *[F.concat(F.lit("street "), "road", F.lit(" in "), c) for c in ("code", "town")]))
    blocks = records.withColumn("key", F.explode(keys))
    following = Window.partitionBy("key").orderBy("plain", "record").rowsBetween(1, neighbours)
    near = blocks.withColumn("near", F.collect_list(F.struct(*facts)).over(following))
    pairs = near.select(F.struct(*facts).alias("a"), F.explode("near").alias("b"))
    least = F.when(F.col("a.phone") == F.col("b.phone"), SAME_TELEPHONE).otherwise(SAME_STREET)
    links = pairs.where(_likeness("a", "b") >= least).select(F.col("a.record").alias("src"), F.col("b.record").alias("dst"))
    # Of the listings of one town and name, the numbers and streets are counted by their least and greatest.
    alone = records.where(F.col("town").isNotNull() & (F.size("words") > 1))
    single = alone.groupBy("town", "plain").agg(F.min("record").alias("dst"), *[(F.min(c) < F.max(c)).alias(c) for c in ("phone", "road")]) \
        .where("NOT coalesce(phone, false) AND NOT coalesce(road, false)").select("town", "plain", "dst")
    links = links.union(alone.join(single, ["town", "plain"]).select(F.col("record").alias("src"), "dst").where("src <> dst")).distinct()
    groups = connected_components(links).select(F.col("node").alias("record"), "component")

    matched = listings.join(groups, "record", "left").withColumn("component", F.coalesce("component", "record"))
    named = matched.groupBy("component").agg(F.min(F.concat_ws(" ", "graph", "subject")).alias("business"), F.count(F.lit(1)).alias("n_listings"))
    return matched.join(named, "component").select("graph", "subject", "name", *list(FIELDS)[1:], "business", "n_listings")
