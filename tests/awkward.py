"""Small input tables covering the edge cases that the inputs may contain.

All values are synthetic test data, including the malformed CSV files and JSON payloads.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from scoreframe.sources import schemas

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

CATEGORIES = [
    "Active",
    "ACTIVE",
    "Active ",
    "",
    "0",
    "家具",
    "Crédit",
    "Crédit",
    'it\'s `${a.b}` \\ "x", y',
]
# POS loan statuses become unprefixed feature names, so each of these causes a name collision.
COLLIDING_STATUSES = [
    *(
        "sk_id_prev",
        "sk_id_curr",
        "TARGET",
        "amt_credit",
        "amt_annuity_x",
        "Days_Late",
        "Age",
        "split",
    ),
    *(
        "prediction",
        "outcome",
        "feature",
        "value",
        "fold",
        "rows",
        "file_id",
        "payload",
        "status",
    ),
]

MALFORMED_FILES = [
    None,
    "",
    "\n1,2\n",
    "sk_id_curr",
    "code_gender\nF\n",
    '﻿"SK_ID_CURR", Code Gender ,code_gender,CODE_GENDER,é\r\n7.0,x,"F, or ""M""",M,\r\n\r\n8,x,"NA",M,1\r\n',
    'sk_id_curr,code_gender\n1,"open\n2,F,extra\n3\n,F\nNULL,F\n4, padded \n5,""\n5,""\n \n',
    "sk_id_curr,cnt_children\n"
    + "\n".join(
        f"1,{text}"
        for text in (
            *(
                "7",
                " +7 ",
                "7.",
                ".7e1",
                "70E-1",
                "7.5",
                "1e19",
                "1e-999999999",
                "0e999999999",
                "-0.0",
                "seven",
            ),
            *(
                "9223372036854775807",
                "9223372036854775808",
                "-9223372036854775808.0",
                "9007199254740993.0",
            ),
            *(
                "7.0000000000000000000000000000000000000000001",
                "1d",
                "0x10",
                "Infinity",
                "\t7",
                "1_000",
                "٣",
                " ",
            ),
        )
    ),
    "sk_id_curr,amt_credit\n1,1.5\n2,-.5e+2\n3,nan\n4,NAN\n5,1f\n6,inf\n7,1 000\n8,N/A",
]

MALFORMED_PAYLOADS = [
    None,
    *(
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"sk_id_curr": 1}]',
        "{}",
        ' {"sk_id_curr" : 1}\n',
    ),
    *(
        '{"sk_id_curr": 1',
        '{"sk_id_curr": 1} x',
        '{"sk_id_curr": 1}{}',
        '{"sk_id_curr": 1},{}',
        '{"sk_id_curr": 1}]',
    ),
    *(
        "{'sk_id_curr': 1}",
        "{sk_id_curr: 1}",
        '{"sk_id_curr": 1,}',
        '{"sk_id_curr": 01}',
        '{"sk_id_curr": 1, 2: 3}',
    ),
    *(
        '{"sk_id_curr": 1, "a": Infinity}',
        '{"sk_id_curr": 1, "a": -Infinity}',
        '{"sk_id_curr": 1, "a": -NaN}',
    ),
    *(
        '{"sk_id_curr": 1, "a": 1.}',
        '{"sk_id_curr": 1, "a": "\\x"}',
        '{"sk_id_curr": 1, "a": "line\nbreak"}',
    ),
    *(
        '{"sk_id_curr": 1, 23: 3}',
        '{"sk_id_curr": 1, "a": "open 12}',
        '{"sk_id_curr": 1, "a": {"b": 1, "b": NaN}}',
    ),
    *(
        f'{{"sk_id_curr": {id_literal}}}'
        for id_literal in (
            *(
                "7.0",
                '"7"',
                "7.5",
                "7e0",
                "-7",
                "true",
                "null",
                "NaN",
                "[7]",
                '"seven"',
                '""',
                '"7:"',
                "1e400",
            ),
            *(
                "9007199254740993.0",
                "9223372036854775807",
                "9223372036854775808",
                '{"sk_id_curr": 7}',
            ),
        )
    ),
    '{"SK_ID_CURR": 1}',
    '{"sk_id_curr": 1, "sk_id_ curr!": 2}',
    '{"sk_id_curr": 1, "sk_id_curr": null}',
    '{"sk\\u005fid_curr": 3, "é": 5, "": 6, "Active": 1, "Active ": 0.25, "ACTIVE": true, "TARGET": 1}',
    '{"sk_id_curr": 4, "ext_risk_2": "0.9", "ext_risk_3": 9e-1, "days_employed": 365243, "cnt_children": false}',
    '{"sk_id_curr": 4, "code_gender": "Active", "flag_own_car": "", "wall_material": 2.5, "occupation_type": "NaN"}',
    '{"sk_id_curr": 4, "code_gender": true, "flag_own_car": ["0"], "wall_material": NaN, "region_rating": "true"}',
    json.dumps(
        {
            "sk_id_curr": 5,
            "comment": 'say "12", \\ ' * 20_000,
            "name_income_type": CATEGORIES[-1],
        }
    ),
]


def write_table(data_dir, table, rows):
    """Write a list of dicts to the table's Parquet file, filling missing columns with null."""
    schema = pa.schema(
        [(name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()]
    )
    pq.write_table(
        pa.Table.from_pylist(rows, schema), data_dir / f"{table.name}.parquet"
    )


def write_edge_case_tables(data_dir):
    """Write all ten tables to ``data_dir`` and return its path."""
    rng = random.Random(11)
    applicant_ids = [-5, 0, 2**53 + 1, *range(1, 90)]
    credit_ids = list(range(60))

    def generate_rows(table, count, **overrides):
        values_by_type = {
            "bigint": [None, 0, -1, -2, 3, -11132, -11133, 365243],
            "double": [
                None,
                float("nan"),
                0.0,
                -0.0,
                0.5,
                0.5,
                0.125,
                0.75,
                0.9,
                -3.5,
                1e15,
            ],
            "int": [0, 0, 0, 1],
            "string": [None, *CATEGORIES],
        }
        values_by_column = {
            name: overrides.get(name, values_by_type[dtype])
            for name, dtype in table.types.items()
        }
        return [
            {name: rng.choice(values) for name, values in values_by_column.items()}
            for _ in range(count)
        ]

    for table, ids in (
        (schemas.APPLICATION_TRAIN, applicant_ids[:70]),
        (schemas.APPLICATION_TEST, applicant_ids[65:]),
    ):
        category_overrides = {
            "code_gender": (
                ["new", None, "0"] if table is schemas.APPLICATION_TEST else ["0", "F"]
            )
        }
        forms = generate_rows(
            table,
            len(ids),
            wall_material=[None, None, "Brick"],
            ext_risk_1=[None, float("nan")],
            **category_overrides,
        )
        write_table(
            data_dir,
            table,
            rng.sample(
                [form | {"sk_id_curr": id_} for form, id_ in zip(forms, ids)], len(ids)
            ),
        )

    join_key_values = {
        "sk_id_curr": [None, 999, *[1] * 20, *applicant_ids[::2]],
        "sk_id_bureau": [None] * 9 + credit_ids,
        "sk_id_prev": [None, 1, 2],
    }
    for table in schemas.HISTORY_TABLES:
        statuses = [
            None,
            *CATEGORIES,
            *(COLLIDING_STATUSES if table is schemas.POS_CASH_BALANCE else []),
        ]
        history = generate_rows(
            table, 150, name_contract_status=statuses, **join_key_values
        )
        write_table(data_dir, table, [*history, *history[:10], {}])

    # One hour before European daylight saving time skips from 02:00 to 03:00.
    before_dst = datetime(2025, 3, 30, 1, 0)
    uploads = [
        {
            "file_id": file_id,
            "file_name": "forms.csv",
            "sent_at": before_dst - timedelta(days=file_id % 3),
            "content": content,
        }
        for file_id, content in enumerate(MALFORMED_FILES * 2)
    ]
    write_table(data_dir, schemas.APPLICATION_UPLOADS, uploads)
    requests = [
        {
            "request_id": request_id,
            "sent_at": before_dst + timedelta(minutes=30 * (request_id % 7)),
            "payload": payload,
        }
        for request_id, payload in enumerate(MALFORMED_PAYLOADS)
    ]
    write_table(data_dir, schemas.SCORING_REQUESTS, requests + requests[::3])
    return str(data_dir)
