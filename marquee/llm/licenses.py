"""Recognising licence texts by the digest of their canonical form.

Two copies of a licence differ in case, punctuation, line breaks, spelling
and the copyright notice. The canonical form removes those differences, so an
entire text can be looked up by its digest in a table of known licences with
an ordinary join. Notices are known by their form, not by the line they are on,
and each text is looked up with its notices as well as without, since some
licences carry one of their own that may stand anywhere once lines are broken
anew. Notices of one line ("Released under the ... License.") are
looked up in the same way, line by line.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word; the second is the canonical one.
EQUIVALENT_SPELLINGS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "artefact": "artifact",
    "authorisation": "authorization",
    "authorised": "authorized",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "initialise": "initialize",
    "judgement": "judgment",
    "licence": "license",
    "licences": "licenses",
    "merchantibility": "merchantability",
    "noncommercial": "non commercial",
    "organisation": "organization",
    "sublicence": "sublicense",
    "sub-license": "sublicense",
    "https:": "http:",
    "whilst": "while",
    "wilful": "willful",
}
# Headings that the texts come with; they come without one as well.
HEADINGS = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)", "MIT License (MIT)", "(The MIT License)", "MIT"),
    "ISC": ("ISC License", "The ISC License", "ISC License (ISC)", "ISC"),
    "Zlib": ("zlib License", "The zlib License", "The zlib/libpng License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License", "Simplified BSD License", "BSD License", "The BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License", "New BSD License", "Modified BSD License", "BSD License", "The BSD License"),
}
# What notices call each licence.
NAMES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache-2.0 License"),
    "Artistic-1.0": ("Artistic License", "Artistic License 1.0"),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License"),
    "CC0-1.0": ("CC0 1.0 Universal License", "CC0 License"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License, Version 1",),
    "GPL-2.0": ("GNU General Public License, Version 2", "GNU General Public License v2.0", "GNU GPL v2", "GPLv2 License", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, Version 3", "GNU General Public License v3.0", "GNU GPL v3", "GPLv3 License", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, Version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, Version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, Version 3", "GNU Lesser General Public License v3.0", "GNU LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"),
    "Zlib": ("zlib License",),
}
SUBJECTS = ("", "This project is ", "This software is ", "This work is ", "This code is ", "This program is ")
GRANTS = ("licensed under the ", "released under the ", "distributed under the ", "licensed under the terms of the ")
# Addresses of the Free Software Foundation in copies of its licences; the first is that of the texts here.
ADDRESSES = (
    r"51 Franklin St(reet)?, Fifth Floor, Boston, MA\s+02110-1301,?\s+USA",
    "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
    "675 Mass Ave, Cambridge, MA 02139, USA",
)
END_OF_TERMS = "END OF TERMS AND CONDITIONS"
# The word or sign with a year or a placeholder, or word and sign together, at the start of a line. A notice ends with
# its line, or with its paragraph if that is short.
_SIGN = r"(?:\(c\)|©)"
_YEAR = r"(?:\d\d(?:\d\d|yy)|year|yyyy)\b"
NOTICE = (
    rf"(?im)^[^\p{{L}}\p{{N}}\n]*(?:(?:copyright\W*{_SIGN}|(?:copyright\b|{_SIGN})[^\p{{L}}\p{{N}}\n]*{_YEAR})[^\n]*"
    r"(?:(?:\n[^\n]*\S[^\n]*){1,3}(?=\n\s*\n))?|all rights reserved\W*$)"
)


def canonical(text: Column) -> Column:
    """``text`` in lower case with single blanks for punctuation and line breaks, one spelling per word."""
    out = F.lower(text)
    for spelling, canon in EQUIVALENT_SPELLINGS.items():
        out = F.replace(out, F.lit(spelling), F.lit(canon))
    return F.trim(F.regexp_replace(out, r"[^\p{L}\p{N}]+", " "))


def without_notices(text: Column) -> Column:
    """``text`` without its copyright notices."""
    return F.regexp_replace(text, NOTICE, "")


def _variants(license_id: str, text: str) -> set[str]:
    """``text`` under each usual heading, with each address or list mark, and with or without what follows its terms."""
    first, _, rest = text.partition("\n")
    headings = HEADINGS.get(license_id, ())
    body = rest if first in headings else text
    out = {text, body, *(f"{heading}\n{body}" for heading in headings)} if "\n" in text.strip() else {text}
    out |= {re.sub(ADDRESSES[0], address, t) for t in out for address in ADDRESSES[1:]}
    if license_id.startswith("BSD"):
        out |= {re.sub(r"(?m)^\d\. ", "* ", t) for t in out}
        out |= {t.replace("COPYRIGHT HOLDER OR", f"COPYRIGHT {party} OR") for t in out for party in ("HOLDERS", "OWNER")}
    terms = {t.partition(END_OF_TERMS)[0] for t in out if END_OF_TERMS in t}
    return out | terms | {t + END_OF_TERMS for t in terms}


def _notices(license_id: str) -> Iterator[str]:
    yield f"SPDX-License-Identifier: {license_id}"
    for name in NAMES[license_id]:
        yield from (subject + grant + name for subject in SUBJECTS for grant in GRANTS)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license_id, text) of the licences that come with the library, and of notices that name them.

    The texts are in the ``license_texts`` folder. A file holds one text;
    files of the same licence differ in what follows ``--``. Each is known in
    the forms it usually comes in.
    """
    folder = resources.files("marquee.llm") / "license_texts"
    texts = [(f.name.removesuffix(".txt").split("--")[0], f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    rows = [(i, variant) for i, text in texts for variant in _variants(i, text)]
    rows += [(i, notice) for i in NAMES for notice in _notices(i)]
    return spark.createDataFrame(sorted(rows), "license_id string, text string")


def scan_licenses(docs: DataFrame, licenses: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, text_digest, license_id and notices.

    ``text_digest`` is that of the text without copyright notices.
    ``license_id`` names the licence that the entire text is (null if none is
    known), ``notices`` lists the licences that any of its lines is, sorted.
    If several known texts share a digest, the least id counts. A null or
    empty text matches nothing. Other columns of ``docs`` are not read.
    """
    forms = F.explode(F.array("text", without_notices(F.col("text"))))
    known = licenses.select("license_id", forms.alias("text")).select("license_id", canonical(F.col("text")).alias("canon"))
    known = known.where(F.col("canon") != "")
    known = known.groupBy(F.sha2("canon", 256).alias("digest"), F.length("canon").alias("size")).agg(
        F.min("license_id").alias("license_id")
    )
    # Only lines as long as some known text need a digest; the join decides on the rest.
    sizes = known.agg(F.collect_set("size")).scalar()
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    canonised = docs.select(
        F.monotonically_increasing_id().alias("_row"),
        F.col(f"`{id_column}`").alias(id_column),
        canonical(whole).alias("_canon"),
        F.when(whole.rlike(NOTICE), canonical(without_notices(whole))).alias("_bare"),
        F.transform(F.split(whole, "\n"), canonical).alias("_lines"),
        sizes.alias("_sizes"),
    )
    digests = canonised.select(
        "_row",
        id_column,
        F.sha2(F.coalesce("_bare", "_canon"), 256).alias("text_digest"),
        F.sha2("_canon", 256).alias("_whole"),
        F.transform(F.filter("_lines", lambda x: F.array_contains("_sizes", F.length(x))), lambda x: F.sha2(x, 256)).alias("_lines"),
    )
    units = digests.select(
        "_row",
        id_column,
        "text_digest",
        F.explode(
            F.concat(
                F.transform(
                    F.array_distinct(F.array("text_digest", "_whole")), lambda x: F.struct(F.lit(True).alias("entire"), x.alias("digest"))
                ),
                F.transform(F.array_distinct("_lines"), lambda x: F.struct(F.lit(False).alias("entire"), x.alias("digest"))),
            )
        ).alias("unit"),
    ).select("_row", id_column, "text_digest", "unit.*")
    return (
        units.join(known.select("digest", "license_id"), "digest", "left")
        .groupBy("_row", id_column, "text_digest")
        .agg(
            F.min(F.when(F.col("entire"), F.col("license_id"))).alias("license_id"),
            F.array_sort(F.collect_set(F.when(~F.col("entire"), F.col("license_id")))).alias("notices"),
        )
        .drop("_row")
    )
