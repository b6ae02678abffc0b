"""Small random tables covering edge cases: hot keys, heavy duplication, ties, nulls and boundary timestamps.

All names, reports and malformed strings are synthetic test data.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from tests.support import make_xml_report

HOT_PATIENT = 2**40
MODALITIES = [
    *["CT"] * 6,
    *["MRI", "MR", "XRAY", "XR", "X-RAY", "US", "ULTRASOUND"],
    *["NM", "ct", " CT", "MRI\xa0", "", None],
]
UNREADABLE_DATES = [
    None,
    "",
    "soon",
    "2025-14-01",
    "2025-02-30",
    "07/03/2025",
    "20250307",
    "0000-00-00",
    "12025-01-01",
]
NAMES = [
    *[
        "Ana Lund",
        "ANA  LUND ",
        "Anna Lund",
        "Anna Lind",
        "Anna Linde",
        "Ana Lnud",
        "Aña Lund",
    ],
    *[
        "Ива Рек",
        "ива рек",
        "Ива Рак",
        "A",
        "B",
        "AB",
        "𝒜B",
        "x" * 90,
        "x" * 91,
        "x" * 89 + "y",
        " ",
        "",
        None,
    ],
]
BIRTH_DATES = ["1970-01-01"] * 5 + [
    "1970",
    "1985-12-9",
    "2000-02-29",
    "1920-05-05 08:00",
    "2025-12-10",
    "never",
    None,
]
GENDERS = ["F", "M", "female", "Male", " F", "X", "", None]
BOUNDARY_INSTANTS = [
    datetime(2025, 12, 1, 6),
    datetime(2025, 12, 8, 6),
    datetime(2025, 12, 15, 6),
    datetime(2025, 10, 1),
    # DST transitions in New York: the first local time does not exist and the second is ambiguous.
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 11, 2, 1, 30),
]
TITLES = [
    "Chest film",
    " chest FILM ",
    "Knee scan",
    "Ωmega view",
    "Head &amp; neck",
    "",
    " ",
]
IMPRESSIONS = [
    "Unremarkable.",
    "Stable. Recheck in 2 weeks.",
    "RECHECK IN 1 MONTH, else recheck in 9 weeks",
    "recheck in 0 weeks",
    "Recheck in 100 weeks.",
    "<![CDATA[<2 mm. Recheck in 4 weeks]]>",
    "Recheck&#32;in 6 weeks",
    "See <b>below</b> recheck in 3 weeks",
    "",
]
LESIONS = [
    '<Lesion site="liver" mm="12"/>',
    '<Lesion site="liver" mm="0007"/>',
    '<Lesion site="Liver" mm="30"/>',
    '<Lesion site="" mm="3"/>',
    '<Lesion site="liver" mm="12345"/>',
    '<Lesion site="liver" mm="4.5"/>',
    '<Lesion mm="9" site="rib &amp; spine"></Lesion>',
    '<Lesion mm="9"/>',
    '<Group><Lesion site="deep" mm="1"/></Group>',
]
XML_VARIANTS = [
    *[lambda xml: xml] * 12,
    lambda xml: f'<?xml version="1.0"?>\n{xml}\n',
    lambda xml: xml.replace("Report>", "Note>"),
    lambda xml: xml.replace("<Report>", '<Report xmlns="urn:example">'),
    lambda xml: xml.replace("<Report>", "<Report><!-- <Title>draft</Title> -->"),
    lambda xml: xml.replace("Title>", "title>"),
    lambda xml: xml.replace("</Report>", "<Title>Second</Title></Report>"),
    lambda xml: xml.replace("Impression>", "Remark>"),
    lambda xml: xml[:-12],
    lambda xml: xml + " trailer",
    lambda xml: xml.replace("</Title>", " & more</Title>"),
    lambda xml: "",
    lambda xml: None,
]


def generate_edge_case_tables(seed):
    """Generate rows for all ten tables, keyed by table name."""
    gen = _RowGenerator(seed)
    orders = [gen.order(order_id) for order_id in range(1, 501)]
    return {
        "imaging_studies": gen.with_copies([gen.study(index) for index in range(400)]),
        "patients": [
            (patient_id, *gen.demographics())
            for patient_id in [HOT_PATIENT, *range(3, 70)]
        ],
        "imaging_orders": gen.with_copies(orders),
        "imaging_reports": gen.with_copies(
            [gen.report(report_id, orders) for report_id in range(1, 701)]
        ),
        "physicians": [
            (1, "Dr Namesake"),
            (2, "Dr Namesake"),
            (3, None),
            (4, " dr  odd "),
            (99, "Dr Idle"),
        ],
        "locations": [(1, "North Wing"), (2, "North Wing"), (99, "Closed Annex")],
        "audit_log": gen.with_copies(
            [row for index in range(120) for row in gen.job_run(index)]
        ),
        "order_changes": gen.with_copies(
            [gen.order_change(change_id, orders) for change_id in range(200)]
        ),
        "patient_changes": gen.with_copies(
            [gen.patient_change(change_id) for change_id in range(200)]
        ),
        "patient_merges": gen.with_copies(
            [
                (merge_id, gen.patient(), gen.patient(), gen.tie())
                for merge_id in range(50)
            ]
        ),
    }


class _RowGenerator(random.Random):
    def with_copies(self, rows):
        rows = rows + self.choices(rows, k=len(rows) // 8) + rows[:1] * (len(rows) // 8)
        self.shuffle(rows)
        return rows

    def or_null(self, value, null_rate=0.08):
        return None if self.random() < null_rate else value

    def patient(self):
        return HOT_PATIENT if self.random() < 1 / 3 else self.randint(1, 30)

    def tie(self):
        return datetime(2025, 6, 1) + timedelta(days=self.randint(0, 5))

    def jitter(self):
        return timedelta(microseconds=self.choice([0, 0, 0, 1, -1, 59_999_999]))

    def instant(self):
        if self.random() < 0.15:
            return self.choice(BOUNDARY_INSTANTS) + self.jitter()
        days = self.choice(
            [self.randint(0, 20), self.randint(0, 90), 7 * self.randint(0, 12)]
        )
        return (
            datetime(2025, 12, 19)
            - timedelta(days=days, hours=self.randint(0, 9))
            + self.jitter()
        )

    def date_text(self):
        day = date(2025, 12, 20) - timedelta(
            days=self.choice(
                [self.randint(0, 45), self.randint(0, 500), 89, 90, 364, 365]
            )
        )
        parseable = [f"{day}"] * 8 + [
            f"{day.year}-{day.month}-{day.day}",
            f"\t{day} ",
            f"{day}T23:59",
            f"{day:%Y-%m}",
        ]
        return self.choice(UNREADABLE_DATES if self.random() < 0.1 else parseable)

    def report_xml(self):
        xml = make_xml_report(self.choice(TITLES), self.choice(IMPRESSIONS))
        if self.random() < 0.5:
            findings = "".join(self.choices(LESIONS, k=self.randint(0, 3)))
            xml = xml.replace("</Title>", f"</Title><Findings>{findings}</Findings>")
        return self.choice(XML_VARIANTS)(xml)

    def study(self, index):
        score = self.choice([None, -1, 0, 59, 60, 79, 80, 85, 95, 100, 255])
        patient_id = self.patient()
        modality = self.choice(MODALITIES)
        return (
            f"S{index}",
            patient_id,
            modality,
            self.date_text(),
            score,
            self.report_xml(),
            self.instant(),
        )

    def demographics(self):
        return self.choice(NAMES), self.choice(BIRTH_DATES), self.choice(GENDERS)

    def order(self, order_id):
        location_id = self.choice([1, 1, 1, 2, 3])
        physician_id = self.randint(1, 6)
        return (
            order_id,
            self.patient(),
            self.choice(MODALITIES),
            self.or_null(self.instant()),
            location_id,
            physician_id,
        )

    def report(self, report_id, orders):
        order_id, _, _, ordered_at, *_ = (
            orders[1]
            if self.random() < 0.2
            else self.choice([*orders, self.order(900)])
        )
        turnaround = timedelta(
            minutes=self.choice(
                [
                    -90,
                    0,
                    1,
                    30,
                    60,
                    240,
                    1440,
                    self.randint(1, 600),
                    self.randint(1, 20_000),
                ]
            )
        )
        signed_at = (
            ordered_at + turnaround + self.jitter()
            if ordered_at and self.random() < 0.7
            else self.instant()
        )
        text = self.choice(
            [
                "Free gas seen.",
                "FREE GAS SEEN.",
                "No free gas.",
                "Tilted 5° 🙂",
                "",
                None,
            ]
        )
        return (
            report_id,
            order_id,
            self.or_null(signed_at),
            self.or_null(self.random() < 0.3),
            text,
            self.instant(),
        )

    def job_run(self, index):
        job_name = self.choice(["summary", "summary", "Summary", "load"])
        start = datetime(2025, 10, 31) + timedelta(hours=self.randint(0, 60))
        for status in self.sample(
            ["STARTED", "FAILED", "SUCCESS", "success"], self.randint(1, 2)
        ):
            end = None
            if status != "STARTED":
                end = self.or_null(
                    start + timedelta(hours=self.randint(-1, 3)) + self.jitter()
                )
            yield f"run-{index}", job_name, start, end, status, self.or_null(
                "Broke.\nBadly.", 0.5
            )

    def order_change(self, change_id, orders):
        null_timestamp_ids = [order[0] for order in orders if order[3] is None]
        order_id, *values = self.order(
            self.choice([self.choice(null_timestamp_ids), self.randint(480, 520), 2])
        )
        return (
            change_id,
            order_id,
            self.choice(["UPSERT", "UPSERT", "DELETE", "delete"]),
            self.tie(),
            *values,
        )

    def patient_change(self, change_id):
        values = self.choice(
            [(None, None, None), ("Ana Lund", "1970", "F"), self.demographics()]
        )
        return (
            change_id,
            self.patient(),
            self.choice([self.tie(), self.instant()]),
            *values,
        )
