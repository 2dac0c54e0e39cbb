"""Input table schemas and the feeds that deliver those tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

Schema = dict[str, str]


def columns(declaration: str) -> Schema:
    """Parse a schema from tokens like ``age:int``. The type defaults to string."""
    parts = (token.partition(":") for token in declaration.split())
    return {name: data_type or "string" for name, _, data_type in parts}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema, table: str) -> DataFrame:
    """Select and cast the declared columns. Missing columns raise instead of being null-filled."""
    missing = sorted(schema.keys() - set(df.columns))
    if missing:
        raise ValueError(f"table {table} lacks the columns {', '.join(missing)}")
    if df.dtypes == list(schema.items()):
        return df
    return df.selectExpr(
        *(f"cast(`{name}` as {data_type})" for name, data_type in schema.items())
    )


TABLE_SCHEMAS: dict[str, Schema] = {
    "admissions": columns("""
        case_no c ext_pat_id pat_name age:int sex postal_code adm_date:date adm_time adm_type
        adm_status adm_cls wish_cls adm_acmd_cat adm_trt_cat adm_nrs_ou adm_dept_ou current_ward
        ref_hosp_1 disch_date:date disch_time disch_nrs_ou disch_dept_ou disch_cls disch_bed
        disch_phy diagnosis_code diagnosis_desc prelim_flag
    """),
    "discharges": columns("""
        load_seq:bigint case_no ext_pat_no postal adm_date:date disch_date:date adm_type
        disch_status disch_class disch_type discharge_type_text discharge_w_in_24_hrs
        discharge_acuity_level trt_cat dept_ou nrs_ou referring_hospital_text
        discharge_physician_name pri_diag_code_text prelim_flag
    """),
    "inflight": columns("""
        case_no ext_pat_id pat_name age:int sex inflight_date:date admit_date:date los:int ward bed
        dept_ou class accom_category trt_cat adm_type attend_phy diagnosis_code diagnosis_desc
        prelim_flag
    """),
    "surgeries": columns("""
        load_seq:bigint case_no operation_date:date ot_begin_time ot_end_time optable cls adm_type
        clinical_dept sub_specialty treatment_ou treatment_rm surgeon surgeon_mcr_no
        anaesthetist_mcr_no prelim_flag
    """),
    "soc_visits": columns("""
        load_seq:bigint case_no visit_no ext_pat_id age:int sex race postal_code visit_date:date
        visit_time visit_type status class trt_cat trt_ou trt_ou_id clinical_dept sub_specialty
        sub_specialty_id attn_phy attn_mcr referral_type referral_hospital comments prelim_flag
    """),
    "ucc_visits": columns("""
        case_no age:int sex race visit_date:date pacs arrival_mode referral_hospital case_end_type
        case_end_type_code att_phy_name att_phy_mcr_no pri_diag_code pri_diag_desc
        pacs_start_date:date pacs_end_date:date trauma_start_date:date trauma_end_date:date
        prelim_flag
    """),
    "extract_files": columns("""
        delivery_id:bigint feed run_no:int file_name prelim_flag content:binary
    """),
    "queue_steps": columns("""
        step_id:bigint service_date:date ic_number queue_no visit_type service_type treatment_ou
        dept_ou appt_time check_in_time wait_start_time serving_start_time wait_time
    """),
    "bed_status": columns("""
        site_id:bigint msg_date:date ward class bis:int occupied:int bor rep_index:int
    """),
    "bed_messages": columns(
        "message_id:bigint site_id:bigint layout sent_at:timestamp_ntz body"
    ),
    "review_files": columns("""
        directory file_name created_at:timestamp_ntz modified_at:timestamp_ntz
    """),
    "code_maps": columns("entry_no:bigint map_name code label levels:array<string>"),
    "surgery_bookings": columns(
        "booking_id:bigint case_no booking_date:date exclusion_reason"
    ),
    "planned_sessions": columns("""
        session_id:bigint resource unit room discipline session_date:date capacity:int
    """),
}

# The date column that assigns each table's rows to a reporting period.
EVENT_DATE_COLUMNS = {
    "admissions": "adm_date",
    "discharges": "disch_date",
    "inflight": "inflight_date",
    "surgeries": "operation_date",
    "soc_visits": "visit_date",
    "ucc_visits": "visit_date",
    "queue_steps": "service_date",
    "bed_status": "msg_date",
    "planned_sessions": "session_date",
}


@dataclass(frozen=True)
class Feed:
    """A series of printouts for one table.

    ``key`` identifies a visit in the two clinic feeds. The other feeds have no key: rows are
    duplicates only if they match on every column.
    """

    name: str
    table: str
    key: tuple[str, ...] = ()

    @property
    def event_date(self) -> str:
        return EVENT_DATE_COLUMNS[self.table]

    @property
    def printed(self) -> Schema:
        """The columns present in a printout, excluding metadata added at load time."""
        metadata_columns = ("load_seq", "prelim_flag")
        return {
            name: data_type
            for name, data_type in TABLE_SCHEMAS[self.table].items()
            if name not in metadata_columns
        }

    @property
    def identity(self) -> list[str]:
        """The deduplication key columns, with the event date first."""
        key_columns = self.key or (*self.printed, "prelim_flag")
        return sorted(key_columns, key=lambda name: name != self.event_date)


ACTIVITY_FEEDS = (
    Feed("admissions", "admissions"),
    Feed("discharges", "discharges"),
    Feed("inflight", "inflight"),
    Feed("surgeries", "surgeries"),
    Feed("ucc", "ucc_visits"),
)
VISIT_FEEDS = (
    Feed("soc", "soc_visits", key=("case_no", "visit_date", "visit_no", "visit_time")),
    Feed("soc_plan", "soc_visits", key=("case_no", "visit_date", "visit_no")),
)
FEEDS = {feed.name: feed for feed in (*ACTIVITY_FEEDS, *VISIT_FEEDS)}
