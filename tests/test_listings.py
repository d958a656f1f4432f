"""Matching of business listings on made-up pages; all names and numbers are invented for the tests."""

from __future__ import annotations

import os
import random

from tables import data_root
from quadsift.jobs.entities import match_business_listings as job
from quadsift.plans.listings import match_business_listings

S, V = "http://schema.org/", "http://www.w3.org/2006/vcard/ns#"


def page(number: int, name: str, **fields: str) -> list[str]:
    """A listing on a page of its own, its address in a blank node of the same label on every page."""
    graph = f"<http://site{number % 7}.example/{number}>"
    return [f'_:b <{S}name> "{name}"@fr {graph}   .', f"_:b <{S}address> _:a {graph}   ."] + [
        f'{"_:b" if key == "telephone" else "_:a"} <{S if key in ("telephone", "postalCode", "addressLocality") else V}{key.replace("_", "-")}> "{value}" {graph}   .'
        for key, value in fields.items()]


def matched(spark, pages: list[list[str]]) -> dict[int, int]:
    """Each page's number to the number of the page that its business is called by."""
    rows = [(i, line) for i, line in enumerate(x for p in pages for x in p)]
    found = match_business_listings(spark.createDataFrame(rows, "line_id long, line string")).collect()
    number = lambda text: int(text.split(" ")[0].rsplit("/", 1)[1])
    groups = {number(r["graph"]): number(r["business"]) for r in found}
    assert all(r["n_listings"] == list(groups.values()).count(number(r["business"])) for r in found)
    return groups


def test_what_counts_as_one_business(spark):
    town = {"addressLocality": "Nantes", "postalCode": "44000"}
    groups = matched(spark, [
        page(0, "Le Café du Port", telephone="+33 2 40 11 22 33", **town), page(7, "CAFE DU PORT", telephone="02.40.11.22.33"),
        page(14, "Caf\\u00E9 Port", street_address="3, rue de l'Été", **town), page(21, "Café  du  Port", street_address="3 rue Ete", **town),
        page(28, "Bar du Lac", telephone="+33 2 40 99 99 99", **town), page(77, "Bar du Lac", telephone="02 40 88 88 88", **town),
        page(84, "Bar du Lac", **town),                                     # may be either of the two
        page(35, "Boutique", **town), page(42, "Boutique", **town),        # a word that many are called by
        page(49, "東京 市場", telephone="12345678"), page(56, "Salon Zed", telephone="12345678"),  # one number, unlike names
        page(63, "--", **town), page(70, "Café du Port")])                  # no word; no address
    assert groups[7] == groups[0] == groups[14] == groups[21] == 0
    assert [groups[i] for i in (28, 35, 42, 49, 56, 63, 77, 84)] == [28, 35, 42, 49, 56, 63, 77, 84] and 70 not in groups


def test_variants_are_found_in_a_crowd(spark):
    """Hundreds of shops of one town, some listed twice with a slip in the name, and one listed everywhere."""
    rng = random.Random(5)
    syllables = ["ka", "lo", "mi", "tru", "ves", "pon", "dar", "shi", "gue", "bor"]
    word = lambda: "".join(rng.choice(syllables) for _ in range(4))
    pages, pairs = [], []
    for i in range(0, 600, 2):
        name, street = f"{word()} {word()}", f"{rng.randrange(1, 99)} rue {word()}"
        slip = rng.randrange(len(name) - 1)
        pages += [page(i, name, street_address=street, addressLocality="Nantes"),
                  page(i + 1, name[:slip] + name[slip + 1:], street_address=street.upper(), addressLocality="NANTES")]
        pairs.append((i, i + 1))
    pages += [page(i, "Hôtel Partout", telephone="99 88 77 66", addressLocality="Nantes") for i in range(1000, 1400)]
    groups = matched(spark, pages)
    assert sum(groups[a] == groups[b] for a, b in pairs) >= 0.97 * len(pairs)
    assert len({groups[i] for i in range(1000, 1400)}) == 1
    assert len({groups[a] for a, _ in pairs}) >= 0.99 * len(pairs)


def test_mirrored_pages_of_a_corpus(spark):
    found = job(spark, os.path.join(data_root(), "sf0.001"))
    assert found.count() == found.select("graph", "subject").distinct().count() > 0
    same = found.where("telephone IS NOT NULL").groupBy("telephone", "name").agg({"business": "collect_set"}).collect()
    assert same and all(len(r[2]) == 1 for r in same if len(r["telephone"]) > 9 and r["name"] != '""')
