"""Reference CSV parser built on Python's csv module, and synthetic CSV test data."""

from __future__ import annotations

import csv
import hashlib
import io
import random

import pyarrow.parquet as pq

from tallymill.schemas import CSV_HEADER

HEADER = ",".join(CSV_HEADER)
BOM = b"\xef\xbb\xbf"

# Synthetic records: seven valid and four invalid.
EXAMPLE = f"""{HEADER}
1001,a1, Blue mug ,6,1/2/2011 8:26,2.55,501,France
1001,B2,"Lamp, 7"" shade",2,1/2/2011 8:26,10.00,501.0,France
1002,A1,Blue mug v2,4,2/13/2011 9:00,2.50,502,Spain
c1003,A1,Blue mug v3,-2,13/2/2011 9:00,2.50,502,Spain
1004,B2,,-5,20/2/2011 10:00,0,,France
1005,ADJ,Write-off,1,21/2/2011 11:00,-30.00,abc,France
1006,D4,Café pin,1,15/6/2004 12:00,0.125,503,Norway
,A1,No invoice,1,1/3/2011 8:00,1.00,501,France
1007,  ,Blank code,x,1/3/2011 8:00,1.00,501,France
1008,A1,Bad price and date,1,31/2/2011 8:00,free,501,France
1009,A1,Null token,1,1/3/2011 8:00,1.00,501,NA
"""


class ReferenceCsvFile:
    def __init__(self, file_id: int, source_path: str, content: bytes):
        self.file_id = file_id
        self.source_path = source_path
        self.content = content
        self.sha256 = hashlib.sha256(content).hexdigest()
        try:
            text, self.encoding = content.removeprefix(BOM).decode("utf-8"), "UTF-8"
        except UnicodeDecodeError:
            text, self.encoding = (
                content.removeprefix(BOM).decode("latin-1"),
                "ISO-8859-1",
            )
        csv.field_size_limit(2**30)
        header_row, *data_rows = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        self.header = [name.strip().lstrip("\ufeff") for name in header_row]
        self.records = [record for record in data_rows if record and header_row]
        self.missing = sorted(set(CSV_HEADER) - set(self.header))

    @property
    def status(self) -> str:
        if not self.header:
            return "no_header"
        return (
            "missing_columns"
            if self.missing
            else "accepted" if self.records else "no_rows"
        )

    def numbered(self) -> list[tuple[int, list[str]]]:
        return [] if self.missing else list(enumerate(self.records, 1))

    def lines(self) -> list[tuple]:
        """Return ``record_no`` and the eight fields of each record, skipping records wider than the header."""
        padding = [""] * len(self.header)
        return [
            (
                record_no,
                *(
                    (record + padding)[self.header.index(name)] or None
                    for name in CSV_HEADER
                ),
            )
            for record_no, record in self.numbered()
            if len(record) <= len(self.header)
        ]


def read_stored_files(data_dir: str) -> list[ReferenceCsvFile]:
    rows = pq.read_table(f"{data_dir}/csv_files.parquet").sort_by("file_id").to_pylist()
    return [
        ReferenceCsvFile(row["file_id"], row["source_path"], row["content"])
        for row in rows
    ]


def make_edge_case_contents() -> list[bytes]:
    """Return synthetic CSV file contents covering edge cases and malformed input."""
    line = "1,A,Mug,1,1/2/2024,2.5,7,France"
    quoted_header = ",".join(f'"{name}"' for name in reversed(CSV_HEADER))
    long_text = 'long ""text"", ' * 40000
    texts = [
        "",
        "\n",
        f"\n{HEADER}\n{line}\n",
        " \n",
        '""\nx\n',
        HEADER,
        f"{HEADER}\r\n\r\n\n",
        f"{HEADER.lower()}\n{line}",
        f"{HEADER.replace(',', ';')}\n{line}",
        f"\ufeff{quoted_header}\r{line}\r\r{line}",
        f"\ufeff\ufeff{HEADER}\n{line}\n\ufeff{line}",
        f"\u00a0{HEADER.replace(',', ' ,\t')},Ünit,,Country,Zone\n{line},a,b,c,d\n{line},a,b,c,d,\n{line}",
        f'{HEADER}\n""\n \n,\n,,,,,,,\n,,,,,,,,\n1,A,PLATE 9",1\n2,A,back\\,1\n3,A,"a"b"c",1'.replace(
            'b"c"', "b"
        ),
        f'{HEADER}\n1,A,"{long_text}",1\n1,A,\x85\u2028\x0b\x1c\x00 😀,2\n',
        EXAMPLE,
    ]
    return [
        *(text.encode() for text in texts),
        BOM,
        EXAMPLE.encode("latin-1"),
        BOM + EXAMPLE.encode("latin-1"),
    ]


def generate_random_content(
    seed: int, num_records: int, encoding: str = "utf-8"
) -> bytes:
    """Generate CSV content in which most records contain quoted line breaks, commas or quotes."""
    rng = random.Random(seed)

    def generate_field() -> str:
        if rng.random() < 0.25:
            fragments = rng.choices(
                ["a", "é", ",", '""', "\n", "\n", "\r\n", "\r"], k=rng.randrange(6)
            )
            return f'"{"".join(fragments)}"'
        return rng.choice(["", "x", "NA", " é ", '9"', "\\"])

    rows = (
        ",".join(generate_field() for _ in range(rng.choice([8, 8, 8, 3, 9])))
        for _ in range(num_records)
    )
    return "".join(
        row + rng.choice(["\n", "\r\n", "\n\n"]) for row in [HEADER, *rows]
    ).encode(encoding)
