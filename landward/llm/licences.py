"""Recognise licence texts and notices by digests of their canonical form."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The folder of full licence texts, one file each, named for the licence; a new version gets a new folder.
TEXTS = "licence_texts/2027.1"
#: Where the terms of a licence end and its advice on how to apply them begins, which copies may leave out.
END = "END OF TERMS AND CONDITIONS"

_GNU = ("This program is free software{} you can redistribute it and/or modify it under the terms of the GNU {}General "
        "Public License as published by the Free Software Foundation{} either version {} of the License, or (at your "
        "option) any later version.")
#: Short licence texts and notices: (licence identifier, text).
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
                   "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
                   "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
                   "permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
                "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    *((f"{name}-{version}", _GNU.format("", kind, ";", number)) for name, kind, version, number in (
        ("GPL", "", "2.0", "2"), ("GPL", "", "3.0", "3"), ("LGPL", "Lesser ", "2.1", "2.1"), ("LGPL", "Lesser ", "3.0", "3"),
        ("AGPL", "Affero ", "3.0", "3"))),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC0-1.0", "Released into the public domain under CC0 1.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
            "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
            "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE "
            "FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS "
            "OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING "
            "OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
            "following conditions: The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
            "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
            "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
            "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
            "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
]

#: Words that mean the same in a licence: (spelling, spelling used instead).
SAME = [
    ("licence", "license"), ("licenced", "licensed"), ("sub license", "sublicense"), ("version", "v"),
    ("non infringement", "noninfringement"), ("copyright holder", "copyright owner"),
    ("copyright holders", "copyright owners"), ("favour", "favor"), ("wilful", "willful"), ("https", "http"),
    ("per cent", "percent"), ("and or", "or"),
]
#: A line that names who holds the copyright, also as a form to fill in. "c)" may begin a clause instead.
_COPYRIGHT_LINE = (r"(?m)^[^\p{L}\p{N}\n©]*+(?:©|copyright\b[^\p{L}\p{N}\n]*+(?:c\)|[0-9©]|yyyy|year\b|.{1,60}[<@])|"
                   r"c\)(?=.*[0-9]{4}|.{0,40}$)|all rights reserved).*$")
#: Where licences name their owner or product, in canonical form: (text with a name, text without).
NAMED = [
    (r"\bneither the names? .{1,200}? (?:nor|or) the names of .{1,60}? may be used", "neither name may be used"),
    (r"\bsoftware is provided by .{1,120}? as is", "software is provided as is"),
    (r"\bin no event shall .{1,160}? be liable", "in no event shall they be liable"),
    (r"\bas is and .{1,80}? disclaims? all", "as is and they disclaim all"),
    (r"^.{1,80}? is free software you can", "this is free software you can"),
]
_NAMES = (r"mit|expat|isc|zlib|apache|boost software|mozilla public|sil open font|blue oak model|creative commons legal code|"
          r"(?:(?:the|new|modified|revised|simplified|original) )*+bsd(?: [0-9] clause)?|[0-9] clause bsd|bsd zero clause|"
          r"gnu (?:(?:lesser|library|affero) )?general public|gnu free documentation|software")
#: The title of a licence, with its version, date and address, at the start of a canonical text. Repeats
#: give nothing back, so that a text of any length takes no stack.
TITLE = (rf"^(?:(?:the )?(?:(?:{_NAMES}) )?license(?: agreement)?(?: (?:mit|isc|bsd|expat|x11)(?: license)?)?"
         r"(?: v [0-9]+(?: [0-9]+)?)?(?: (?:[0-9]{1,2} )?(?:january|february|march|april|may|june|july|august|september|"
         r"october|november|december)(?: [0-9]{1,2})? [0-9]{4})?(?: http www apache org licenses)?(?: |$))++")


def canonical(text: Column, lines: bool = False) -> Column:
    """Lower case, without copyright lines and punctuation, in one spelling and single spaces.

    Every word has a space on both sides. With `lines`, line breaks stay, as words of their own.
    """
    text = F.regexp_replace(F.lower(text), _COPYRIGHT_LINE, " ")
    if lines:
        text = F.replace(text, F.lit("\n"), F.lit(" \n "))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+" if lines else r"[^\p{L}\p{N}]+", " ")
    text = F.regexp_replace(F.concat(F.lit(" "), F.trim(text), F.lit(" ")), " v(?=[0-9])", " v ")
    for spelling, instead in SAME:
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {instead} "))
    return text


def digest(form: Column) -> Column:
    """The digest under which a canonical text is looked up; null for one without words.

    A title at its start and the names of owners don't count.
    """
    form = F.regexp_replace(F.trim(form), TITLE, "")
    for named, instead in NAMED:
        form = F.regexp_replace(form, named, instead)
    return F.nullif(F.sha2(form, 256), F.sha2(F.lit(""), 256))


def full_texts() -> list[tuple[str, str]]:
    """(licence identifier, text) of all full texts, also without what follows their terms."""
    found = []
    for file in files(__package__).joinpath(TEXTS).iterdir():
        licence, text = file.name.removesuffix(".txt"), file.read_text("utf-8")
        terms, end, _ = text.partition(END)
        found += [(licence, part) for part in dict.fromkeys([text, terms + end, terms])]
    return found


def known_licences(spark: SparkSession, texts: list[tuple[str, str]] | None = None) -> DataFrame:
    """(digest, licence) for each known text; of equal texts the first licence by name stands."""
    if texts is None:
        full = full_texts()
        marks = [(licence, f"SPDX-License-Identifier: {licence}") for licence in {name for name, _ in NOTICES + full}]
        texts = NOTICES + marks + full
    rows = spark.createDataFrame(texts, "licence string, text string")
    return (rows.select(digest(canonical(F.col("text"))).alias("digest"), "licence").filter("digest is not null")
            .groupBy("digest").agg(F.min("licence").alias("licence")))


def scan_licences(docs: DataFrame, known: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, text_licence, notices) for every document.

    text_licence names the licence whose text the whole document is, and is null for others.
    `notices` lists, sorted and each once, the licences that whole lines or paragraphs of it state. Null
    and empty texts have none. Each row is judged by its own text, also where keys are null or repeat.
    """
    body = F.col(f"`{text}`")
    lines = canonical(body, lines=True)
    # Only a paragraph of several lines that speaks of a license can state more than its lines do.
    blocks = F.filter(F.split(lines, r"\n *\n[ \n]*"), lambda p: p.contains("license") & p.contains("\n"))
    text_digest = digest(canonical(body))
    blocks = F.array_except(F.transform(blocks, lambda p: digest(canonical(p))), F.array(text_digest))
    parts = F.concat(F.transform(F.split(lines, "\n"), digest), blocks)
    whole = F.array(F.struct(text_digest.alias("digest"), F.lit(True).alias("whole")))
    units = F.concat(whole, F.transform(F.array_distinct(parts), lambda d: F.struct(
        d.alias("digest"), F.lit(False).alias("whole"))))
    # Rows of one key and one text have the same licences, so the two together stand for a row.
    row = F.struct(F.col(f"`{key}`").alias("key"), F.sha2(body, 256).alias("text"))
    found = (docs.select(row.alias("row"), F.explode(units).alias("unit"))
             .select("row.*", "unit.*").join(known, "digest").groupBy("key", "text").agg(
                 F.min(F.when(F.col("whole"), F.col("licence"))).alias("text_licence"),
                 F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices")))
    rows = docs.select(row.alias("row")).select("row.*")
    return (rows.join(found, rows["key"].eqNullSafe(found["key"]) & (rows["text"] == found["text"]), "left")
            .select(rows["key"].alias(key), "text_licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")))
