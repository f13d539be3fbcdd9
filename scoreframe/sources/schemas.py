"""Schemas and required columns of the lender's input tables."""

from __future__ import annotations

from dataclasses import dataclass

APPLICANT_ID = "sk_id_curr"
CREDIT_ID = "sk_id_bureau"
LOAN_ID = "sk_id_prev"
TARGET = "target"


@dataclass(frozen=True)
class TableSchema:
    """The declared schema of an input table. Extra columns are allowed and are handled by data type."""

    name: str
    ddl: str
    required: tuple[str, ...]
    multiline: bool = False
    """Whether string values may contain line breaks. Multiline CSV files are not splittable."""

    @property
    def types(self) -> dict[str, str]:
        """The declared type of each column, in schema order."""
        return dict(column.split() for column in self.ddl.split(","))


_FORM_FIELDS_DDL = """
    name_contract_type string, code_gender string, flag_own_car string, cnt_children bigint,
    amt_income_total double, amt_credit double, amt_annuity double, amt_goods_price double,
    name_income_type string, name_education_type string, name_family_status string,
    name_housing_type string, occupation_type string, organization_type string,
    days_birth bigint, days_employed bigint, days_registration double, region_rating bigint,
    cnt_bureau_inquiries bigint, years_at_address double, own_car_age double, living_area double,
    wall_material string, ext_risk_1 double, ext_risk_2 double, ext_risk_3 double
"""
_REQUIRED_FORM_FIELDS = (
    "code_gender",
    "name_family_status",
    "days_birth",
    "days_employed",
    "days_registration",
)

APPLICATION_TRAIN = TableSchema(
    "application_train",
    f"sk_id_curr bigint, target int, {_FORM_FIELDS_DDL}",
    required=(APPLICANT_ID, TARGET, *_REQUIRED_FORM_FIELDS),
)
APPLICATION_TEST = TableSchema(
    "application_test",
    f"sk_id_curr bigint, {_FORM_FIELDS_DDL}",
    required=(APPLICANT_ID,),
)
BUREAU = TableSchema(
    "bureau",
    """sk_id_bureau bigint, sk_id_curr bigint, credit_active string, credit_currency string,
    credit_type string, days_credit bigint, days_credit_enddate bigint, days_overdue bigint,
    amt_credit_sum double, amt_credit_debt double, amt_annuity double, creditor_note string""",
    required=(
        CREDIT_ID,
        APPLICANT_ID,
        "credit_active",
        "credit_currency",
        "credit_type",
    ),
    multiline=True,
)
BUREAU_BALANCE = TableSchema(
    "bureau_balance",
    "sk_id_bureau bigint, months_balance bigint, status string",
    required=(CREDIT_ID, "months_balance", "status"),
)
PREVIOUS_APPLICATION = TableSchema(
    "previous_application",
    """sk_id_prev bigint, sk_id_curr bigint, name_contract_type string, amt_annuity double,
    amt_application double, amt_credit double, amt_down_payment double, name_contract_status string,
    days_decision bigint, cnt_payment bigint, code_reject_reason string, channel_type string,
    loan_purpose string, goods_category string, yield_group string""",
    required=(
        LOAN_ID,
        APPLICANT_ID,
        "name_contract_type",
        "name_contract_status",
        "code_reject_reason",
        "channel_type",
        "loan_purpose",
        "goods_category",
        "yield_group",
    ),
)
POS_CASH_BALANCE = TableSchema(
    "pos_cash_balance",
    """sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, cnt_instalment bigint,
    cnt_instalment_future bigint, name_contract_status string, days_late bigint""",
    required=(LOAN_ID, APPLICANT_ID, "name_contract_status"),
)
CREDIT_CARD_BALANCE = TableSchema(
    "credit_card_balance",
    """sk_id_prev bigint, sk_id_curr bigint, months_balance bigint, amt_balance double,
    amt_credit_limit double, amt_drawings double, cnt_drawings bigint, amt_payment double,
    name_contract_status string, days_late bigint""",
    required=(LOAN_ID, APPLICANT_ID, "name_contract_status"),
)
INSTALLMENTS_PAYMENTS = TableSchema(
    "installments_payments",
    """sk_id_prev bigint, sk_id_curr bigint, num_instalment_version bigint,
    num_instalment_number bigint, days_instalment bigint, days_entry_payment bigint,
    amt_instalment double, amt_payment double""",
    required=(LOAN_ID, APPLICANT_ID),
)
APPLICATION_UPLOADS = TableSchema(
    "application_uploads",
    "file_id bigint, file_name string, sent_at timestamp_ntz, content string",
    required=("file_id", "sent_at", "content"),
    multiline=True,
)
SCORING_REQUESTS = TableSchema(
    "scoring_requests",
    "request_id bigint, sent_at timestamp_ntz, payload string",
    required=("request_id", "sent_at", "payload"),
    multiline=True,
)

APPLICATION_TABLES = (APPLICATION_TRAIN, APPLICATION_TEST)
HISTORY_TABLES = (
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATION,
    POS_CASH_BALANCE,
    CREDIT_CARD_BALANCE,
    INSTALLMENTS_PAYMENTS,
)
