"""Licence texts found by the digest of their canonical form.

Licence texts are copied with other capitals, punctuation, spelling and
copyright lines. All of that is normalised away before a text is hashed, so one
digest stands for every such copy, and a scan is a hash join of digests. A
document is looked up as a whole, and so is each of its lines, which finds the
one-line notices that close many documents. A longer text is also looked for
within documents: wherever its opening words stand, as many characters as it has
are hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.tables import read_documents, text_or_empty

MIT_TERMS = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
ISC_TERMS = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
"""
BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.\n"
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

#: Known licence texts and notices by name. Copyright lines are left out, as the canonical form drops them.
KNOWN_TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "SPDX-License-Identifier: MIT",
        MIT_TERMS,
        "MIT License\n" + MIT_TERMS,
    ],
    "ISC": [
        "Released under the ISC License.",
        "SPDX-License-Identifier: ISC",
        ISC_TERMS,
        "ISC License\n" + ISC_TERMS,
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.""",
    ],
    "BSD-2-Clause": [
        "SPDX-License-Identifier: BSD-2-Clause",
        BSD_CONDITIONS + BSD_DISCLAIMER,
        "BSD 2-Clause License\n" + BSD_CONDITIONS + BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "SPDX-License-Identifier: BSD-3-Clause",
        BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
        "BSD 3-Clause License\n" + BSD_CONDITIONS + BSD_NAMES + BSD_DISCLAIMER,
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3.",
        "Licensed under the GNU General Public License, version 3.",
        "SPDX-License-Identifier: GPL-3.0-only",
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "This work is licensed under CC BY-NC 4.0.", "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "This work is licensed under CC BY 4.0.", "SPDX-License-Identifier: CC-BY-4.0"],
}

#: Long licence texts, as (licence, opening, characters, digest) of the canonical form: the terms alone, and the whole text with title and appendix.
LONG_TEXTS: list[tuple[str, str, int, str]] = [
    ("Apache-2.0", "terms and conditions for use reproduction and distribution 1", 8796, "7b0bb1d8dbcbea1c802d3a288b3fd4d1c82b219c4c4282bea036884ebf036aea"),
    ("Apache-2.0", "apache license version 2 0 january 2004 http www apache org ", 8865, "f9138026e58bdb767e6c6e974637ff9aacbaedf2695e30fef144e5d7d84448ff"),
    ("Apache-2.0", "apache license version 2 0 january 2004 http www apache org ", 9920, "1503ed7ce6c2188ed269646562607a76b5c74bff588f36b20862ee3af525f3ea"),
    ("GPL-2.0", "everyone is permitted to copy and distribute verbatim copies", 14380, "1d3015d0c95ac4c468939c7dc58e73a3f73a8592aa68d2af118ce60740773df7"),
    ("GPL-2.0", "gnu general public license version 2 june 1991 51 franklin s", 14483, "e1270b653c300290e7c039142bccb8776f9b5d14e8a05bc4e87dc7d1614a3b34"),
    ("GPL-2.0", "gnu general public license version 2 june 1991 51 franklin s", 17117, "efe73660e5476cf0368fc0fc143f624ff9d1b73c4484b14a9969dd20c5786821"),
    ("GPL-3.0", "everyone is permitted to copy and distribute verbatim copies", 30918, "4868f466a3292b095d887ce2ca00548d3969efb48c33f6aced9a20c59f578c19"),
    ("GPL-3.0", "gnu general public license version 3 29 june 2007 everyone i", 30968, "ac6b52d57c0104e687039148f7b8e370e04c9bb5705bb786f8ef814eb65e8636"),
    ("GPL-3.0", "gnu general public license version 3 29 june 2007 everyone i", 33406, "eaab5d82fdcca441d83a1913bbf07e4de3a739e190578c0bffde24f84e93bb2a"),
    ("GPL-1.0", "everyone is permitted to copy and distribute verbatim copies", 9312, "526a998a5f0ae9ed2e8c2dc03c12942fc9d724df13b0787dd3c80881d3688444"),
    ("GPL-1.0", "gnu general public license version 1 february 1989 51 frankl", 9415, "6375a768fd262bf5281905a9585411d2d0fb4ea15cb08cfcba49f73fedb82abc"),
    ("GPL-1.0", "gnu general public license version 1 february 1989 51 frankl", 11765, "8f586b09c093668e2db772bdcfc1d5dc0b03e0e862fccbff035e1bf134e9b224"),
    ("LGPL-2.0", "everyone is permitted to copy and distribute verbatim copies", 22166, "73dbe68688642ea8753271a313d85ca880b4dc28379e1b21b2615f96758c5210"),
    ("LGPL-2.0", "gnu library general public license version 2 june 1991 51 fr", 22277, "504542bce5421b0f5a7e63ddb55443ccb300b27a65ba6bfc1370fed16a3af260"),
    ("LGPL-2.0", "gnu library general public license version 2 june 1991 51 fr", 24130, "61af4dcea4e412e8ccfb8877fd2762bd6d962f8d42a9fa2c06cf7b4613f2c908"),
    ("LGPL-2.1", "everyone is permitted to copy and distribute verbatim copies", 23249, "7cc1b31b95dd0bec1ff475bffceda6889681862c0b7d0da58cf97d3ae0a5d4bf"),
    ("LGPL-2.1", "gnu lesser general public license version 2 1 february 1999 ", 23365, "48d2010e70a815a564f914b0c7c1e80d7a6843793348fed3684c957112fe0aa4"),
    ("LGPL-2.1", "gnu lesser general public license version 2 1 february 1999 ", 25217, "4d55922bdeafabde164d75448bbfb0b474bf952bbb541325364010900acd9891"),
    ("LGPL-3.0", "everyone is permitted to copy and distribute verbatim copies", 7047, "13980739d6423be0921994d8ce3ce547437735b0e6733161f70b19c962f194b7"),
    ("LGPL-3.0", "gnu lesser general public license version 3 29 june 2007 eve", 7104, "aae2b222477171fb64e298e7965e768a9a6f85320646b266c94399ac029d42be"),
    ("MPL-1.1", "1 definitions 1 0 1 commercial use means distribution or oth", 20977, "4fbf4b1f3d8cf5d05e627fcb1b0dded60f72dbb2e5c2bc5bb929a8db71982f2d"),
    ("MPL-1.1", "mozilla public license version 1 1 1 definitions 1 0 1 comme", 21012, "80cd52a1836f5ea3706bd2afa402fc448999d4a22581ee62d4041bd8a08efd87"),
    ("MPL-1.1", "mozilla public license version 1 1 1 definitions 1 0 1 comme", 22467, "a1b36de49a400e3d3385d5987188db954a084f9876243aa7207cd91de3f24a7b"),
    ("MPL-2.0", "1 definitions 1 1 contributor means each individual or legal", 13626, "8f27174c93cb7f68399e5e71af858fdef9c2151b9de96b0dd9bab40a165711b3"),
    ("MPL-2.0", "mozilla public license version 2 0 1 definitions 1 1 contrib", 13661, "075fcdf87448c49dbad8c5f7963f0eb6907a3d8eae1b431ba2988508499ec0de"),
    ("MPL-2.0", "mozilla public license version 2 0 1 definitions 1 1 contrib", 14341, "f82071285728ca3ec7685ee9bc4acdae0b8267142a4d20b8f1805eabedb4a98a"),
    ("CC0-1.0", "statement of purpose the laws of most jurisdictions througho", 6181, "bb878d68e2bd11ce5ffb0510fa88413b5dfd6d8fe1de780da66de6f74cf984af"),
    ("CC0-1.0", "creative commons legal code cc0 1 0 universal creative commo", 6691, "cccf7894e1b9f4ba9f97728bf0c5baf9e07bc2ac93da7a51556451b1fb2b868e"),
    ("Artistic-1.0", "the artistic license preamble the intent of this document is", 5833, "08f1dc258c8f9e175155356aa1dd0dead8cfdec586bc1bb4c8b1452699a91702"),
    ("BSD-3-Clause", "redistribution and use in source and binary forms with or wi", 1361, "21ce5e311a0ef74591e636cf6d0a236029bcaa0ee86324ac68d5748657aa8651"),
    ("GFDL-1.2", "everyone is permitted to copy and distribute verbatim copies", 18277, "893cfaa4ed374ccd5be70e589f7549e7225d4fab41f4ed2469dd04662ec3b7db"),
    ("GFDL-1.2", "gnu free documentation license version 1 2 november 2002 51 ", 18386, "84f3c9e8cdded0036378e7e6eb92ac6570731434d2fc46027f259264dc16501e"),
    ("GFDL-1.2", "gnu free documentation license version 1 2 november 2002 51 ", 19583, "94541e73869af10ab6bd68a29575eede324e54e7d5237e7386d12444f593af60"),
    ("GFDL-1.3", "everyone is permitted to copy and distribute verbatim copies", 20749, "b05b2bea1732c0cf884ed9806e715194592c433821b770f37f8ec58b6f5f14ea"),
    ("GFDL-1.3", "gnu free documentation license version 1 3 3 november 2008 h", 20821, "ccfa2750c2a3b9dae93f959cfa64078cc3a306c4a4cd4cfaf18365396202da90"),
    ("GFDL-1.3", "gnu free documentation license version 1 3 3 november 2008 h", 22018, "a92fdbaeafedd9cbeb812ebbded06ee07e3b1427c81cfc333e682109c594d826"),
]

#: Characters of a text's opening, and how long a text is at least to be looked for within documents.
OPENING = 60
LEAST_WITHIN = 300

#: Spellings that count as equal: the first is written as the second.
EQUIVALENT_WORDS = {
    "licence": "license",
    "licences": "licenses",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "whilst": "while",
    "non infringement": "noninfringement",
    "https": "http",
}


#: Words that a licence notice begins with where it follows a copyright statement on one line.
NOTICE_STARTS = "licen[sc]ed|released|distributed|redistribution|permission|spdx|this (?:work|project|software|program|file)"


def canonical(text: Column) -> Column:
    """Lower case, without copyright statements and punctuation, in one spelling, words parted by single spaces."""
    plain = F.regexp_replace(F.lower(text), rf"(?m)^[\s\W]*(copyright\b(?=.*(\d{{4}}|\(c\)|©))|\(c\)(?=.*\d{{4}})|©|all rights reserved).*?(?=\b(?:{NOTICE_STARTS})\b|$)", " ")
    plain = F.concat(F.lit(" "), F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for spelling, usual in EQUIVALENT_WORDS.items():
        plain = F.replace(plain, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(plain)


def known_digests(spark: SparkSession, texts: dict[str, list[str]] = KNOWN_TEXTS, long_texts: list[tuple[str, str, int, str]] = LONG_TEXTS) -> DataFrame:
    """``licence, opening, n_chars, digest`` of the given texts; a table of their number, small enough to broadcast."""
    rows = [F.struct(F.lit(name).alias("licence"), F.lit(text).alias("text")) for name, known in texts.items() for text in known]
    listed = spark.range(1).select(F.explode(F.array(*rows)).alias("known")).select("known.licence", canonical(F.col("known.text")).alias("plain"))
    short = listed.select("licence", F.left("plain", F.lit(OPENING)).alias("opening"), F.length("plain").alias("n_chars"), F.sha2("plain", 256).alias("digest"))
    return short.union(spark.createDataFrame(long_texts, short.schema)).distinct()


def _texts_within(plain: str, known: DataFrame) -> Column:
    """Digests of all places in a canonical text where a longer known text may stand."""
    places = known.where(F.col("n_chars") >= LEAST_WITHIN).select("opening", "n_chars").distinct().collect()
    found = [
        F.when(F.contains(plain, F.lit(opening)), F.regexp_extract_all(plain, F.lit(f"(?=({opening}.{{{n_chars - len(opening)}}})){opening}"), F.lit(1)))
        for opening, n_chars in sorted(places)
    ]
    none = F.array().cast("array<string>")
    return F.transform(F.flatten(F.array(none, *[F.coalesce(spans, none) for spans in found])), lambda span: F.sha2(span, 256))


def find_licences(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """``doc_id, text_licence, licences`` for every row of ``docs``.

    ``text_licence`` names the licence whose text the whole document is, or is
    null. ``licences`` lists, in order and once each, the licences that the
    document, a part of it or one of its lines states; it is empty if there is none. Rows that
    share an id share their findings. ``known`` defaults to the built-in texts.
    """
    known = known_digests(docs.sparkSession) if known is None else known
    text = text_or_empty()
    lines = F.transform(F.array_distinct(F.split(text, "\n")), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part")))
    parts = docs.select("doc_id", F.explode(F.concat(F.array(F.struct(F.lit(True).alias("whole"), text.alias("part"))), lines)).alias("at")).select("doc_id", "at.*")
    plain = parts.select("doc_id", "whole", canonical(F.col("part")).alias("plain"))
    itself = F.array(F.struct("whole", F.sha2("plain", 256).alias("digest")))
    within = F.transform(_texts_within("plain", known), lambda digest: F.struct(F.lit(False).alias("whole"), digest.alias("digest")))
    digests = plain.select("doc_id", F.explode(F.when(F.col("whole"), F.concat(itself, within)).otherwise(itself)).alias("at")).select("doc_id", "at.*")
    found = digests.join(F.broadcast(known.select("digest", "licence").distinct()), "digest").groupBy(F.col("doc_id").alias("_id"))
    stated = found.agg(F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"), F.sort_array(F.collect_set("licence")).alias("licences"))
    return (
        docs.select("doc_id")
        .join(stated, F.col("doc_id").eqNullSafe(F.col("_id")), "left")
        .select("doc_id", "text_licence", F.coalesce("licences", F.array().cast("array<string>")).alias("licences"))
    )


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences stated by each document of the whole ``documents`` table."""
    return find_licences(read_documents(spark, tables_dir))
