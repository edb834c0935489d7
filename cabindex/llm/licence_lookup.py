"""Licence texts and notices, found by joining digests of whole canonical texts and names.

A text is brought to a canonical form: lower case, one spelling, no punctuation, no
copyright lines. A text that is a known licence, however it was laid out, then has that
licence's digest. A notice or SPDX line is found by the digest of the licence name in it.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabindex.llm.staging import staged

# Licences that notices name, beside those with a text in the folder ``licences``, by SPDX identifier.
NAMED = """
AGPL-3.0-only Artistic-2.0 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0
CC-BY-ND-4.0 CC-BY-SA-3.0 CC-BY-SA-4.0 CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 MIT-0 OFL-1.1 PostgreSQL Unicode-3.0 WTFPL
""".split()
# Other names of licences than their identifiers and what NAME_FORMS makes of them.
OTHER_NAMES = {
    "BSD-2-Clause": ["2-clause BSD", "simplified BSD", "BSD 2-clause simplified", "FreeBSD"],
    "BSD-3-Clause": ["3-clause BSD", "new BSD", "modified BSD", "revised BSD", "BSD 3-clause new or revised"],
    "BSL-1.0": ["Boost Software 1.0", "Boost 1.0"],
    "CC0-1.0": ["CC0"],
    "MIT": ["Expat", "MIT (Expat)", "MIT (MIT)"],
}

# Spellings that mean the same; the second is the canonical one. Words stand between single spaces.
SPELLINGS = [
    (" licence ", " license "),
    (" licences ", " licenses "),
    (" licenced ", " licensed "),
    (" sub license ", " sublicense "),
    (" non infringement ", " noninfringement "),
    (" acknowledgement ", " acknowledgment "),
    (" favour ", " favor "),
    (" merchantibility ", " merchantability "),
    (" copyright owner ", " copyright holder "),
    (" http ", " https "),
]


# Numbers and letters of list items, such as "1.", "(b)" and "iv)", but not the end of "version 2." or a "(c) 2020".
ITEM = (
    "(?<![^\\s])\\(?(?:[0-9]{1,2}|[a-z]|[ivx]{2,4})[.)](?=\\s)(?!\\s+[<\\[]?(?:[0-9]|year|yyyy))"
    "(?<!(?:version|v|licen[sc]e|gpl|apache|mpl)\\s{1,9}[0-9]{1,2}[.)])"
)
# Repeated groups have a limit here and below: Java matches them by recursion, and a text that repeats one without
# end would overflow the stack.
# Lines that name a copyright holder. Licences themselves have lines that begin with "copyright" and one of these words.
COPYRIGHT = (
    "^(?:c |© |portions |parts ){0,4}(?:copyright|copyrights|©) (?!(?:also|and|are|disclaimer|doctrines|holders?|if|in|interest|"
    "laws?|license|like|line|notices?|of|on|or|owners?|ownership|patent|permission|resulting|statement|the (?:software|"
    "library)|those|treaty)(?: |$))|^c [0-9]{4} |^spdx filecopyrighttext |^all rights reserved$"
)
# Titles that a licence text may begin with or lack.
TITLE = (
    "^(?:(?:the )?(?:software )?license(?: agreement)? (?=the |mit |bsd |isc |zlib |permission |redistribution ))?(?:"
    "(?:the )?(?:mit|expat|x11|isc|zlib|zlib libpng|bsd zero clause|zero clause bsd|0bsd|"
    "(?:(?:new|modified|revised|simplified) )?bsd(?: [23] clause)?(?: new or revised| new| revised| modified| simplified)?|"
    "[23] clause bsd) license(?: mit| expat| isc| iscl| 0bsd| bsd [23] clause)? |"
    "apache license (?:version 2 0 )?(?:january 2004 )?(?:https www apache org licenses )?|"
    "gnu (?:lesser |library )?general public license (?:version [0-9 ]+(?:[a-z]+ [0-9]{4} )?)?|"
    "mozilla public license (?:version [0-9] [0-9] )?|boost software license version 1 0 (?:august 17th 2003 )?|"
    "creative commons legal code |cc0 1 0 universal ){0,6}"
)
# The holder's name within the conditions of BSD licences.
HOLDER = "(neither the name) .{1,150}? (?:nor|or) the names? of (?:its|any|other|the|their) contributors"

# What a notice says before the name of the licence.
GRANT = (
    "^(?:.* )?spdx license identifier (.+)$|^(?:[^ ]+ ){0,12}?(?:licensed|released|distributed|redistributed|available|"
    "published|provided) under (?:the )?(?:terms (?:and conditions )?of )?(?:either (?:of )?)?(?:the |an? )?(.+)$"
)
# Notices that usually take several lines.
LONG_NOTICE = (
    "(?:under|subject to) the terms of (?:the )?(gnu (?:lesser |library |affero )?general public license (?:v(?:ersion)? ?[0-9 ]+)?(?:only )?"
    "as published by the free software foundation(?: inc)?(?: either)?(?: version [0-9](?: [0-9])?)?(?: of the license)?"
    "(?: only)?(?: or at your option any later version)?|mozilla public license v(?:ersion)? [0-9] [0-9](?= if a copy))"
)
# Steps that bring the names of a licence to one form, close to its SPDX identifier.
NAME_FORMS = [
    (" (?:see|you may|you can|which|a copy|for details|for more|if a copy) .*$", " "),
    (" as published by the free software foundation(?: inc)?| either| of the license| at your option| the(?: license)?(?= $)", ""),
    (" or (?:any )?(?:later|newer|higher)(?: versions?)?(?= )| any later version(?= )|(?<=[0-9])\\+", " or later"),
    (" (?:gnu )?(?:lesser|library) general public license| gnu lgpl", " lgpl"),
    (" (?:gnu )?affero general public license| gnu agpl", " agpl"),
    (" (?:gnu )?general public license| gnu gpl", " gpl"),
    (" mozilla public license", " mpl"),
    (" eclipse public license", " epl"),
    (" creative commons zero| creative commons cc0", " cc0"),
    (" creative commons(?: attribution)?(?: cc)?(?: by)?(?= )", " cc by"),
    (" non ?commercial", " nc"),
    (" share ?alike", " sa"),
    (" no ?deriv(?:ative)?s?(?: works)?", " nd"),
    (" (?:license|software license|version|v|international|unported|universal|the|public domain dedication)(?= )", ""),
    ("(?<=[ a-z])v(?=[0-9])", " "),
    ("(?<= [0-9]) 0(?= )", ""),
    (" only(?= )", ""),
    (" +", " "),
]


def canonical_lines(text: Column) -> Column:
    """The lines of a text in canonical form, without list numbers, empty lines and copyright lines."""
    plain = F.regexp_replace(F.lower(text), ITEM, " ")
    plain = F.regexp_replace(plain, "[^\\p{L}\\p{N}\n©+]+", " ")
    plain = F.regexp_replace(plain, " *\n *", " \n ")
    plain = F.concat(F.lit(" "), plain, F.lit(" "))
    for spelling, canonical in SPELLINGS:
        plain = F.replace(plain, F.lit(spelling), F.lit(canonical))
    lines = F.transform(F.split(plain, "\n"), lambda x: F.trim(x))
    return F.filter(lines, lambda x: (x != "") & ~x.rlike(COPYRIGHT))


def text_digest(lines: Column) -> Column:
    """SHA-256 of a whole text from its canonical lines, without its title and the holder's name."""
    text = F.regexp_replace(F.array_join(lines, " "), TITLE, "")
    return F.sha2(F.regexp_replace(text, HOLDER, "$1"), 256)


def name_digest(name: Column) -> Column:
    """SHA-256 of the one form of a licence's name; no whole text has the same."""
    name = F.concat(F.lit(" "), name, F.lit(" "))
    for form, canonical in NAME_FORMS:
        name = F.regexp_replace(name, form, canonical)
    return F.sha2(F.concat(F.lit("name:"), F.trim(name)), 256)


def named_licences(lines: Column) -> Column:
    """The licence names in the notices of a text, from its canonical lines."""
    # Every notice has one of these words, and few other lines do.
    likely = F.filter(lines, lambda x: x.contains("license") | x.contains(" under "))
    short = F.transform(likely, lambda x: F.concat(F.regexp_extract(x, GRANT, 1), F.regexp_extract(x, GRANT, 2)))
    long = F.regexp_extract_all(F.array_join(lines, " "), F.lit(LONG_NOTICE), F.lit(1))
    parts = F.transform(
        F.concat(short, long), lambda x: F.split(x, " or (?!later|at your|any|newer|higher|revised)| and | with ")
    )
    return F.array_distinct(F.filter(F.flatten(parts), lambda x: x != ""))


def known_digests(spark: SparkSession) -> DataFrame:
    """``digest, licence_id`` of the known licences and their names: some hundred rows."""
    texts = [
        (entry.name.removesuffix(".txt"), entry.read_text("utf-8"))
        for entry in resources.files("cabindex.llm").joinpath("licences").iterdir()
        if entry.name.endswith(".txt")
    ]
    ids = {licence for licence, _ in texts} | set(NAMED)
    names = [(licence, licence) for licence in ids]
    names += [(i.replace("-only", "-or-later"), i.replace("-only", "-or-later")) for i in ids if i.endswith("-only")]
    names += [(licence, name) for licence, others in OTHER_NAMES.items() for name in others]
    # Many copies end with the terms, or leave out how to apply them.
    last = "END OF TERMS AND CONDITIONS"
    for licence, text in texts[:]:
        if last in text:
            terms = text[: text.rindex(last)]
            texts += [(licence, terms), (licence, terms + last)]
    rows = [(licence, text, False) for licence, text in texts] + [(licence, name, True) for licence, name in names]
    known = spark.createDataFrame(rows, "licence_id string, text string, is_name boolean")
    lines = canonical_lines(F.col("text"))
    digest = F.when(F.col("is_name"), name_digest(F.array_join(lines, " "))).otherwise(text_digest(lines))
    return known.select(digest.alias("digest"), "licence_id").distinct()


def licences(documents: DataFrame) -> DataFrame:
    """The licence that each text is, and those that its notices put it under.

    Returns for every row of ``documents`` (``doc_id, text``): ``doc_id, digest`` (SHA-256
    of the canonical text), ``licence_id`` (null if the whole text is no known licence or
    notice) and ``notice_ids``, the sorted licences that notices in the text name. Null and
    empty texts have the digest of an empty text and no licence.
    """
    known = F.broadcast(known_digests(documents.sparkSession))
    lines = F.col("lines")
    # Written once, so that each text is brought to its canonical form only once.
    rows = staged(
        documents.select("doc_id", canonical_lines(F.coalesce("text", F.lit(""))).alias("lines")).select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            text_digest(lines).alias("digest"),
            (F.size(lines) == 1).alias("one_line"),
            F.transform(named_licences(lines), name_digest).alias("names"),
        ),
        "licence-digests",
    )
    noted = (
        rows.select("row", F.explode("names").alias("digest"))
        .join(known, "digest")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set("licence_id")).alias("notice_ids"))
    )
    only_notice = F.when(F.col("one_line") & (F.size("notice_ids") == 1), F.col("notice_ids")[0])
    return (
        rows.drop("names")
        .join(known, "digest", "left")
        .join(noted, "row", "left")
        .select(
            "doc_id",
            "digest",
            F.coalesce("licence_id", only_notice).alias("licence_id"),
            F.coalesce("notice_ids", F.array().cast("array<string>")).alias("notice_ids"),
        )
    )
