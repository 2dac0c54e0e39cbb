"""Generators for small synthetic tables with far dirtier data than production.

All patients, doctors, emails and files are synthetic, and some files are intentionally corrupted.
Values are drawn from small pools with near matches and nulls to force collisions on every key.
"""

import io
import random
import zipfile
from datetime import date, datetime, timedelta

from wardbook.sources.schemas import FEEDS, TABLE_SCHEMAS

WARDS = [
    "LW2",
    "LW3",
    "LW8",
    "LW91",
    "LWEDTU",
    "LWASW",
    "LWASW2",
    "LWDSW",
    "lw2",
    "LCUCC",
]
DEPARTMENTS = [
    "LSHAGERI",
    "LSCHRO",
    "LSFAMED",
    "LSPALL",
    "LSCHCACA",
    "LSCHRO ",
    "LSNEW",
]
CLASSES = [
    "A",
    "B1",
    "B2",
    "B2P",
    "C",
    "CP",
    "NR",
    "SUB",
    "SUBP",
    "PTE",
    "PTRF",
    "c",
    "STAFF",
]
BEDS = ["A1", "B1", "B2", "B2+", "C", "ISO", "ICU", "HD", "OTHER"]
TREATMENTS = ["GEN1", "GEN1", "GEN2", "CCU1", "HD2", "NC", "hd1"]
PATIENTS = ["UNREGISTERED"] * 15 + [f"PT{number}" for number in range(30)]
CLINICS = ["LCRHM", "LCAOCC", "LCOTHER"]
REFERRERS = [
    *["Intra-Dept referral Ward"] * 5,
    "Intra-Dept referral A&E",
    "Intra-Dept referral SOC",
    " Tarnwick University Hospital (A&E)",
    " Made-up Hospital",
    "Court",
    "Self",
]
TIMES = [
    "00:00:00",
    "09:00:00",
    "10:00:30",
    "23:30:00",
    "24:00:00",
    "9:00:00",
    "09:00:00\n",
]
HH_MM_TIMES = [
    "08:00",
    "08:00",
    "08:45",
    "00:07",
    "23:59",
    "24:00",
    " ",
    "--:--",
    "8:00",
]
DOCTORS = ["Dr Ana", "Dr Bö", "Dr Cy", "APN Dee", "CANCELLATION"]
STAFF = ["MRC01", "MRP01", "LPSY01", "MR1", "MR2"]

VALUES_BY_COLUMN_GROUP = {
    "ward nrs_ou adm_nrs_ou current_ward disch_nrs_ou": WARDS,
    "dept_ou adm_dept_ou disch_dept_ou sub_specialty_id": DEPARTMENTS,
    "class cls adm_cls disch_cls disch_class": CLASSES,
    "accom_category adm_acmd_cat wish_cls": BEDS,
    "trt_cat adm_trt_cat discharge_acuity_level": TREATMENTS,
    "ext_pat_id ext_pat_no ic_number": PATIENTS,
    "referral_hospital referring_hospital_text ref_hosp_1": REFERRERS,
    "ot_begin_time ot_end_time": TIMES,
    "appt_time check_in_time wait_start_time serving_start_time wait_time": HH_MM_TIMES,
    "attn_phy att_phy_name surgeon": DOCTORS,
    "attn_mcr att_phy_mcr_no surgeon_mcr_no anaesthetist_mcr_no": STAFF,
    "status adm_status disch_status": ["A", "A", "A", "P", "p"],
    "adm_type": [
        "EM",
        "EM",
        "EL",
        "SD",
        "DI",
        "SO",
        "TA",
        "DS",
        "ES",
        "DO",
        "EM2",
        "REL",
        "em",
    ],
    "visit_type": [
        "FV",
        "FV",
        "RV",
        "RV",
        "FW",
        "RW",
        "DF",
        "DR",
        "FD",
        "RD",
        "FV2",
        "LAB",
    ],
    "discharge_type_text": ["Home", "Home", "Death Coroner", "Absconded", "death"],
    "discharge_w_in_24_hrs": ["X", None, None, "x"],
    "referral_type": [
        "Polyclinics",
        "Direct Access G",
        "Pte Practitione",
        "Pte Hospital",
        "Self",
    ],
    "clinical_dept": ["Chronic Program", "Healthy Aging Program", "Fast Program"],
    "sub_specialty": [
        "Fast General Surgery",
        "Chronic General Surgery",
        "Palliative Care",
        "Eye",
    ],
    "treatment_ou": ["Day Surgery OT", "Main Operating Theatre", "Endoscopy Suite"],
    "optable": ["1A", "3B", "MSP", "", "m"],
    "trt_ou_id": CLINICS,
    "service_type": ["Consultation", "Consultation", "X-ray", "Dressing"],
    "arrival_mode": ["Walk In", "Police Vehicle"],
    "case_end_type": ["Home", "Discharge to Prison"],
    "postal postal_code": ["123456", "123456.0", "12"],
    "disch_type case_end_type_code": ["01", "01.0", "2"],
    "comments": ['said "no", twice', " padded ", "a\\b", "café\x85", "Case note 2800"],
    "exclusion_reason": [None, None, "patient's choice"],
    "age": [0, 1, 4, 5, 42, 84, 85, 101, -1],
}
VALUES_BY_COLUMN = {
    name: values
    for names, values in VALUES_BY_COLUMN_GROUP.items()
    for name in names.split()
}

# Dates on both sides of period boundaries and of the day thresholds used by the indicators.
ANCHOR_DATES = [date(2018, 6, 1), date(2018, 12, 1), date(2020, 1, 1), date(2021, 1, 1)]
ANCHOR_DATES += [
    date(2021, 7, 15),
    date(2021, 10, 1),
    date(2021, 12, 1),
    date(2021, 12, 31),
]
DAYS = [
    anchor + timedelta(offset)
    for anchor in ANCHOR_DATES
    for offset in (-1, 0, 0, 1, 30, 119)
]


def make_random_row(schema, rng, days=DAYS, cases=120):
    def make_value(name, data_type):
        if name == "case_no":
            return f"2800{rng.choice([0, rng.randrange(cases), rng.randrange(cases)])}"
        if name == "prelim_flag":
            return rng.choice("NNNY")
        if rng.random() < 0.06:
            return None
        default_values = {"date": days, "string": ["one", "two"]}.get(data_type, [1, 2])
        return rng.choice(VALUES_BY_COLUMN.get(name, default_values))

    return {name: make_value(name, data_type) for name, data_type in schema.items()}


def make_random_rows(table, count, rng, **row_kwargs):
    """Generate ``count`` random rows plus 10% duplicates, then assign unique IDs in random order."""
    schema = TABLE_SCHEMAS[table]
    rows = [make_random_row(schema, rng, **row_kwargs) for _ in range(count)]
    for row in rows:
        if "disch_date" in row and row["adm_date"] and rng.random() < 0.8:
            row["disch_date"] = row["adm_date"] + timedelta(
                rng.choice([0, 0, 1, 2, 31])
            )
    rows += [dict(row) for row in rng.sample(rows, count // 10)]
    for id_column in ("load_seq", "step_id", "booking_id") & schema.keys():
        for row, row_id in zip(rows, rng.sample(range(10 * count), len(rows))):
            row[id_column] = row_id
    return rows


def code_maps():
    specialties = {
        "LSHAGERI": "Geriatrics",
        "LSCHRO": "Medicine",
        "LSFAMED": "Medicine",
    }
    maps = {
        "acuity": {"GEN1": "Level 1", "CCU1": "Total", "HD2": "Level 3", "GEN2": None},
        "class_abc": dict(
            zip(CLASSES, "A1 B1 B2 B2 C C A1 Subsidized Subsidised Private".split())
        ),
        "class_moh": dict(zip(CLASSES, "A1 B1 B2 B2 C C C".split())),
        "resident_type": dict(zip(CLASSES, ["Citizen", "Foreigner"] * 5)),
        "resident_moh": dict(zip(CLASSES, ["Resident", "Non-Resident"] * 6)),
        "dept_name": {
            "LSHAGERI": "Geri",
            "LSCHRO": "Chronic",
            "LSFAMED": "Fast",
            "LSPALL": "Pall",
        },
        "program": {"LSHAGERI": "Healthy Aging Program", "LSFAMED": "Fast Program"},
        "moh_dept": {**specialties, "LSPALL": "Unlisted"},
        "moh_dept_adm": {**specialties, "LSFAMED": None, "LSPALL": "Unlisted"},
        "moh_dept_disch": specialties,
        "ward_cls": {"LW2": "B2", "LW8": "B1"},
        "nrs_ou": {"Ward 2": "LW2", "WARD 2": "LW2", "Ward 15": "LW15"},
        "f04_source": {"Self": "Self", "Court": "Others"},
        "f04_specific": {"Self": "Not Applicable"},
        "usual_type": {"Self": "Self", "Court": "Agency"},
        "specialty_code": {"LCRHM": "35", "LSCHCACA": "3", "LCAOCC": None},
        "specialty": dict.fromkeys(["Geriatrics", "Medicine", "Neonatology"]),
        "cardiologist": {"MRC01": None},
        "psychiatrist": {"MRP01": None},
        "investigation": dict.fromkeys(["X-ray", "Consultation"]),
        "excluded_outcome": dict.fromkeys(["Absconded", "Death Coroner"]),
        "excluded_referrer": {" Made-up Hospital": None},
        "sensitive_referrer": {"Court": None},
        "f12_line": {
            "L1": ["Resident", "Not TeleHealth", "New", "Private"],
            "L2": ["Resident", "Not TeleHealth", "New", "Private"],
            "L3": ["Resident", "TeleHealth", "New"],
            "L4": None,
        },
        "f04_line": {
            "L1": ["GP", "Not Applicable", "Private", "Not TeleHealth"],
            "L2": ["Self", "Not Applicable", "Subsidised", None],
        },
    }
    entries = [
        (name, code, value)
        for name, codes in maps.items()
        for code, value in codes.items()
    ]
    entries += [("acuity", "GEN2", "Too late"), ("dept_name", "LSCHRO", "Old name")]
    entries += [("specialty", "Medicine", None), ("class_abc", "PTRF", "Class A")]
    return make_code_map_rows(*entries)[::-1]


def make_code_map_rows(*entries):
    return [
        {"entry_no": entry_no, "map_name": name, "code": code}
        | {"levels" if isinstance(value, list) else "label": value}
        for entry_no, (name, code, value) in enumerate(entries)
    ]


def bed_status(rng):
    return [
        {
            "site_id": rng.choice([1, 2]),
            "msg_date": rng.choice(DAYS[::2]),
            "ward": rng.choice(["Ward 2", "WARD 2", "Ward 15", "Ward 99", None]),
            "class": rng.choice(["B2", "C", "ICU", "Classless", "Unused"]),
            "bis": rng.choice([0, 3, 31, 75]),
            "rep_index": rng.choice([0, 0, 1]),
        }
        for _ in range(40)
    ]


def bed_messages(rng):
    def make_line():
        cells = [
            rng.choice(
                ["", "", "Ward 4", "WARD 8", "ICU1", "ICU / HD", "Total", "Ward"]
            ),
            rng.choice(["B2", "C", "ISO", "ICU", "Classless", "b2", ""]),
            rng.choice(
                ["12", "7", "007", "7*", "7**", "closed", "1234567890", "٣", ""]
            ),
            rng.choice(["5", "0", "-", "5*"]),
            rng.choice(["50%", "50%", "50 %", "%"]),
        ]
        return rng.choice([" ", "\t", "\u00a0", "\u3000"]).join(cells)

    def make_body():
        prefix = rng.choice(
            ["Ward 2 ", "WARD 7 ", "100% sure: Ward 2 C 1 1 100%\nWARD 7 ", ""]
        )
        table = "\r\n".join(make_line() for _ in range(rng.choice([0, 4, 30])))
        return rng.choice([f"{prefix}{table}\nBed desk"] * 9 + [None])

    return [
        {
            "message_id": message_id,
            "site_id": rng.choice([1, 2]),
            "layout": rng.choice(["new", "old"]),
            "sent_at": datetime.fromordinal(rng.choice(DAYS[18:]).toordinal())
            + timedelta(hours=rng.choice([0, 9, 23])),
            "body": make_body(),
        }
        for message_id in rng.sample(range(1000), 120)
    ]


def review_files(rng):
    directories = [
        "//host/reviews/Finance",
        "//host/old/Finance",
        "//host/reviews/R&D 1",
        "Plain",
    ]
    file_names = [
        "M.xlsx",
        "M.xls",
        "a",
        ".xlsx",
        "Ann.xlsx",
        "Ann.xlsm",
        "ann.xlsx",
        "🗂.xlsx",
        "ｚ.xlsx",
    ]
    dst_gap_timestamp = datetime(2021, 3, 14, 2, 30, 0, 600_000)
    mtime_offsets = [0, 0.3, 0.5, -0.6, -0.7, 3600]
    return [
        {
            "directory": directory,
            "file_name": name,
            "created_at": dst_gap_timestamp,
            "modified_at": dst_gap_timestamp
            + timedelta(seconds=rng.choice(mtime_offsets)),
        }
        for directory in directories
        for name in rng.sample(file_names, 7)
    ]


def zipped(text, members=("listing.txt",)):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for member in members:
            archive.writestr(member, text.encode("iso-8859-1"))
    return buffer.getvalue()


def make_paged_report(feed, records, rng):
    """Render ``records`` as a paginated report with shuffled, aliased and sometimes missing columns."""
    aliases = {
        "referral_type": ["Ref Type"],
        "referral_hospital": ["Ref. Hospital", "Ref.Hosp."],
    }
    columns = [
        name for name in feed.printed if name == "case_no" or rng.random() < 0.97
    ]
    if feed.name == "discharges":
        columns = [name for name in columns if name != "trt_cat"]
    rng.shuffle(columns)

    def format_column_name(name):
        words = name.title().split("_")
        variants = [
            " ".join(words),
            f"  {'.'.join(words)} ",
            ". ".join(words),
            "/".join(words),
        ]
        return rng.choice(variants + aliases.get(name, []) * 3)

    def format_value(value):
        if isinstance(value, date):
            return rng.choice(
                [f"{value:%d.%m.%Y}", f"{value.day}.{value.month}.{value.year}"]
            )
        return "" if value is None else str(value)

    def format_record(record):
        return "\t".join(
            ["", "*", *(format_value(record.get(name)) for name in columns)]
        ).rstrip("\t")

    header = "\t".join(["", "Unnamed: 1", *map(format_column_name, columns)])
    lines = ["Listing"] * rng.choice([0, 3, 3, 3, 3, 3, 3, 50, 50, 51]) + [header]
    for record in records:
        lines += rng.choice(
            [[], [], ["", "Page 2", header], [format_record({"case_no": "1100"})]]
        )
        lines.append(format_record(record))
    lines.append(format_record({"case_no": "End of 2800"}))
    line_ending = rng.choice(["\n", "\r\n"])
    return line_ending.join(lines) + rng.choice(["", line_ending])


def make_queue_export(rng):
    def make_line():
        fields = [
            "1",
            rng.choice(["7/1/2022", "07/01/2022", "31/02/2022", "2022-01-07", ""]),
            "",
        ]
        fields += rng.choices(
            ["PT1", " ", "", '"a,""b"""', '" "', '""', "  ", "é\\", "--:--"], k=12
        )
        return ",".join(fields[: rng.choice([15, 15, 15, 6, 1])])

    lines = ["Queue – made up", "", ',"a, b"', "", "", "S/N,Service Date"]
    lines += [
        rng.choice([make_line(), make_line(), make_line(), "", " ", "#2,1/1/2022"])
        for _ in range(25)
    ]
    return rng.choice(["\n", "\r\n"]).join(lines).encode()


def deliveries(feed, existing_rows, rng, runs=(1, 2, 3, 4, 5)):
    """Generate a feed's files for each run, duplicating and updating existing and delivered rows."""
    pool = rng.sample(existing_rows, min(len(existing_rows), 6))
    pool += [make_random_row(feed.printed, rng) for _ in range(8)]

    def make_record():
        base_row = dict(rng.choice(pool))
        updates = {
            name: rng.choice(VALUES_BY_COLUMN[name])
            for name in ("status", "age")
            if name in base_row
        }
        return base_row | (updates if rng.random() < 0.5 else {})

    def make_content(file_name):
        records = [make_record() for _ in range(rng.choice([0, 4, 4, 9]))]
        if records and rng.random() < 0.1:
            records[-1][feed.event_date] = rng.choice(
                ["31.2.2021", "2021-01-05", " 1.2.2021"]
            )
        text = make_paged_report(feed, records, rng)
        if file_name.endswith(".txt"):
            return text.encode() + rng.choice([b"", b"", b"", b"\xff"])
        return rng.choice([zipped(text)] * 12 + [zipped(text)[:-30], b""])

    file_names = ["a.zip", "B (copy).zip", "é%20.zip.bak", "d.zip", "e.zip"]
    files = []
    for run_no in runs:
        run_file_names = rng.sample(file_names, rng.choice([0, 2, 3, 4])) + [
            rng.choice(["f.ZIP", "g.txt"])
        ]
        for name in run_file_names:
            delivery = {"feed": feed.name, "run_no": run_no, "file_name": name}
            files.append(
                delivery
                | {"prelim_flag": rng.choice("YYyNn"), "content": make_content(name)}
            )
    return files


def assign_delivery_ids(files):
    return [
        file | {"delivery_id": delivery_id} for delivery_id, file in enumerate(files)
    ]


def planned_sessions(rng):
    resources = [
        ("theatre", "Day Surgery OT", "one", "General Surgery", 240),
        ("theatre", "Main Operating Theatre", "idle", None, 0),
        ("clinic ", "lcrhm", "one", "Eye", 16),
    ]
    columns = ["resource", "unit", "room", "discipline", "capacity"]
    sessions = (
        dict(zip(columns, rng.choice(resources)), session_date=day) for day in DAYS
    )
    return [
        session | {"session_id": session_id}
        for session_id, session in enumerate(sessions)
    ]


def tables(seed):
    rng = random.Random(seed)
    custom_sizes = {"soc_visits": 1500, "queue_steps": 1500, "surgery_bookings": 200}
    default_sizes = dict.fromkeys(
        ["admissions", "discharges", "inflight", "surgeries", "ucc_visits"], 500
    )
    rows_by_table = {
        name: make_random_rows(name, count, rng)
        for name, count in (default_sizes | custom_sizes).items()
    }
    for step in rows_by_table["queue_steps"]:
        step.update(
            treatment_ou=rng.choice(CLINICS), visit_type=rng.choice(["FV", "RV", "FW"])
        )

    files = [
        file
        for feed in FEEDS.values()
        for file in deliveries(feed, rows_by_table[feed.table], rng)
    ]
    for name in ("queue.csv", "queue.zip"):
        delivery = {"feed": "queue", "run_no": 1, "file_name": name, "prelim_flag": "N"}
        files.append(delivery | {"content": make_queue_export(rng)})
    return rows_by_table | {
        "extract_files": assign_delivery_ids(files),
        "code_maps": code_maps(),
        "bed_status": bed_status(rng),
        "bed_messages": bed_messages(rng),
        "review_files": review_files(rng),
        "planned_sessions": planned_sessions(rng),
    }
