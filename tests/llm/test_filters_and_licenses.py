"""URL filters and licence scans against plain Python that looks at every pair.

All hosts, list entries, notices and paths are made up for the tests.
"""

import datetime as dt
import math
import random
import re
from collections import Counter

from quayline.llm.license_scan import TEMPLATES, match_notices, scan_licenses
from quayline.llm.url_filters import judge_captures

START = dt.datetime(2025, 1, 1)


def test_captures_equal_every_entry_looked_at(spark):
    pick = random.Random(5)
    labels = ["a", "b", "shop", "B"]

    def host():
        return ".".join(pick.choice(labels) for _ in range(pick.randrange(1, 4))) + "." + pick.choice(["example", "test"])

    entries = [(host(), pick.random() < 0.6, START + dt.timedelta(hours=pick.randrange(30))) for _ in range(150)]
    # One host has most captures, and many of them are the same.
    captures = [("http://a.b.example/p" if pick.random() < 0.6 else f"https://{host()}:443/x", START + dt.timedelta(hours=pick.randrange(-2, 32))) for _ in range(600)]
    captures += [(None, START), ("http://a.b.example/", None)]

    def expected(url, fetched_at):
        if url is None or fetched_at is None:
            return None
        parts = re.match(r"https?://([^/:]+)", url).group(1).lower().split(".")
        for k in range(len(parts)):
            domain = ".".join(parts[k:])
            known = [(changed_at, listed) for name, listed, changed_at in entries if name.lower() == domain and changed_at <= fetched_at]
            if known and max(known)[1]:
                return domain
        return None

    rows = judge_captures(
        spark.createDataFrame(captures, "url string, fetched_at timestamp"),
        spark.createDataFrame(entries, "domain string, listed boolean, changed_at timestamp")).collect()
    found = Counter((row.capture.url, row.capture.fetched_at, row.listed_domain, row.blocked) for row in rows)
    assert found == Counter((url, at, expected(url, at), expected(url, at) is not None) for url, at in captures)
    assert len({row.listed_domain for row in rows}) > 5


def test_closest_template_equals_all_cosines(spark):
    pick = random.Random(6)
    counts = [Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", text.lower())) for _, text in TEMPLATES]
    spread = Counter(term for terms in counts for term in terms)

    def weights(terms):
        found = {term: (1 + math.log(n)) * (math.log(len(TEMPLATES) / spread.get(term, 1)) + 1) for term, n in terms.items()}
        norm = math.sqrt(sum(weight**2 for weight in found.values()))
        return {term: weight / norm for term, weight in found.items()}

    vectors = [(name, weights(terms)) for (name, _), terms in zip(TEMPLATES, counts)]
    notices = {}
    for k in range(60):
        words = pick.choice(TEMPLATES)[1].split()[:200]
        notices[str(k)] = " ".join(word if pick.random() < 0.8 else pick.choice(["the", "newword", "License", "4.0"]) for word in words)
    found = match_notices(spark, spark.createDataFrame(list(notices.items()), "key string, block string"), TEMPLATES).collect()
    assert len(found) == len(notices)
    for row in found:
        own = weights(Counter(re.findall(r"[^\W_]+(?:\.[0-9]+)*", notices[row.key].lower())))
        products = {}
        for name, vector in vectors:
            products[name] = max(products.get(name, 0), sum(weight * vector.get(term, 0) for term, weight in own.items()))
        best = max(products.values())
        assert math.isclose(row.similarity, best, abs_tol=1e-8) and math.isclose(products[row.license], best, abs_tol=1e-8)


def test_inherited_licenses_equal_a_walk_up_the_folders(spark):
    pick = random.Random(7)
    notices = {"MIT": "Released under the MIT License.", "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
               "unknown": "Use is subject to the Example Corporation evaluation license."}
    folders = sorted({"/".join(pick.choice("abc") for _ in range(depth)) for depth in (1, 2, 3, 4) for _ in range(12)})
    licensed = {folder: pick.choice(sorted(notices)) for folder in folders if pick.random() < 0.3}
    files = [(f"{folder}/LICENSE", notices[name]) for folder, name in licensed.items()]
    plain = [f"{pick.choice(folders[:1] + folders)}/file-{k}.txt" for k in range(200)] + ["at-the-top.txt"]

    def walk(path):
        while "/" in path:
            path = path.rsplit("/", 1)[0]
            if path in licensed:
                return licensed[path], "folder"
        return None, None

    rows = scan_licenses(spark.createDataFrame(files + [(path, "some text") for path in plain], "path string, text string")).collect()
    found = {row.file.path: (row.license, row.origin) for row in rows}
    assert found == {path: walk(path) for path in plain} | {f"{folder}/LICENSE": (name, "notice") for folder, name in licensed.items()}
