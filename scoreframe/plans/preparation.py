"""Preprocessing that converts application forms and history into numeric model features.

Training fits a :class:`Preprocessor`. Applying the saved preprocessor to new forms keeps their
features consistent with those the model was trained on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat

from scoreframe.functions.columns import array_literal, double_array
from scoreframe.functions.sql_text import as_number
from scoreframe.learning.boosting import FEATURES_COL
from scoreframe.operators.codes import encode, fit_label_encoding
from scoreframe.operators.joins import salted_left_join
from scoreframe.operators.medians import exact_median, replace_placeholders
from scoreframe.operators.profiling import profile_missing_values
from scoreframe.operators.shaping import drop_columns, get_string_columns
from scoreframe.plans.features import APPLICATION_BLOCK, FeatureContract
from scoreframe.plans.history import HistoryFeatures
from scoreframe.runtime import run_concurrently
from scoreframe.sources.outputs import VersionedOutput, OutputVersion
from scoreframe.sources.schemas import APPLICANT_ID, TARGET

DAYS_EMPLOYED = "days_employed"

# Sentinel values that mark days_employed as unknown.
EMPLOYMENT_SENTINELS = (365243, 0)


def employment_median(forms: DataFrame) -> float | None:
    """Return the exact median of ``days_employed``, including sentinel values."""
    return (
        exact_median(forms, DAYS_EMPLOYED) if DAYS_EMPLOYED in forms.columns else None
    )


def impute_days_employed(median: float | None) -> Column:
    """Return ``days_employed`` with sentinel values replaced by ``median``."""
    return replace_placeholders(DAYS_EMPLOYED, EMPLOYMENT_SENTINELS, median)


def get_form_fields(forms: DataFrame) -> list[str]:
    """Return all form columns except the applicant id and the label."""
    return [column for column in forms.columns if column not in (APPLICANT_ID, TARGET)]


def find_sparse_fields(forms: DataFrame) -> list[str]:
    """Return the fields with too many missing values to train on."""
    return _collect_dropped_columns(
        profile_missing_values(forms, get_form_fields(forms))
    )


def save_drop_list(forms: DataFrame, output: VersionedOutput) -> DataFrame:
    """Save the missing-value profile and the list of sparse fields, and return the profile."""
    version = output.draft()
    profile_df = version.write(profile_missing_values(forms, get_form_fields(forms)))
    version.commit(dropped=_collect_dropped_columns(profile_df))
    return profile_df


def load_drop_list(output: VersionedOutput) -> list[str]:
    """Load the list of sparse fields written by :func:`save_drop_list`."""
    return output.current().facts["dropped"]


def _collect_dropped_columns(profile_df: DataFrame) -> list[str]:
    return [row["column_name"] for row in profile_df.filter("dropped").collect()]


def form_codes(forms: DataFrame) -> DataFrame:
    """Fit a label encoding for each string field, ordering categories by their lowest applicant id."""
    return fit_label_encoding(
        forms, get_string_columns(forms, without=[APPLICANT_ID]), APPLICANT_ID
    )


@dataclass(frozen=True)
class FormEncoding:
    """Encoding and imputation parameters fitted on the application forms alone.

    Attributes:
        fields: The fields used as features, in schema order.
        categorical: The string-typed subset of ``fields``.
        dropped: The fields excluded from the features.
        median: The value imputed for sentinels in ``days_employed``.
        codes: The label code of every category, including those of dropped fields.
    """

    fields: Sequence[str]
    categorical: Sequence[str]
    dropped: Sequence[str]
    median: float | None
    codes: DataFrame

    @classmethod
    def fit(cls, forms: DataFrame, drop: Sequence[str] | None = None) -> FormEncoding:
        """Fit on labelled forms, excluding the fields in ``drop`` (by default, the sparse fields)."""
        dropped_fields, median, codes_df = run_concurrently(
            forms.sparkSession,
            lambda: find_sparse_fields(forms) if drop is None else list(drop),
            lambda: employment_median(forms),
            lambda: form_codes(forms),
        )
        features_df = drop_columns(forms.drop(APPLICANT_ID, TARGET), dropped_fields)
        return cls(
            features_df.columns,
            get_string_columns(features_df),
            dropped_fields,
            median,
            codes_df,
        )

    def refit(self, forms: DataFrame) -> FormEncoding:
        """Refit the median and label codes on another batch of forms, keeping the same fields."""
        median, codes_df = run_concurrently(
            forms.sparkSession,
            lambda: employment_median(forms),
            lambda: form_codes(forms),
        )
        return replace(self, median=median, codes=codes_df)

    def apply(self, forms: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        """Return ``passthrough_cols`` and the encoded feature array; missing values and absent fields become 0."""
        input_cols = set(forms.columns)
        if DAYS_EMPLOYED in input_cols:
            forms = forms.withColumn(DAYS_EMPLOYED, impute_days_employed(self.median))
        encoded_df = encode(
            forms,
            self.codes,
            [field for field in self.categorical if field in input_cols],
        )
        feature_exprs = (
            f"coalesce({as_number(field)}, 0)" if field in input_cols else "0"
            for field in self.fields
        )
        return encoded_df.select(
            *passthrough_cols, double_array(feature_exprs).alias(FEATURES_COL)
        )


@dataclass(frozen=True)
class Preprocessor:
    """The fitted encoding and feature contract that convert forms and their history into model features."""

    encoding: FormEncoding
    contract: FeatureContract

    @classmethod
    def load(cls, output: VersionedOutput) -> Preprocessor:
        """Load the preprocessor from ``output``, whether it was saved alone or with a feature matrix or model."""
        return cls.read_from(output.current())

    def save(self, output: VersionedOutput, **metadata: object) -> None:
        """Commit the preprocessor and additional ``metadata`` as the current version of ``output``."""
        version = output.draft()
        self.write_to(version)
        version.commit(**metadata)

    @classmethod
    def read_from(cls, version: OutputVersion) -> Preprocessor:
        """Read the preprocessor written by :meth:`write_to`."""
        encoding = FormEncoding(
            **version.facts["encoding"], codes=version.read("codes")
        )
        return cls(encoding, FeatureContract(version.facts["features"]))

    def write_to(self, version: OutputVersion) -> None:
        """Write the preprocessor to the same version as its feature matrix or model."""
        version.write(self.encoding.codes, "codes")
        version.facts["encoding"] = {
            name: value
            for name, value in vars(self.encoding).items()
            if name != "codes"
        }
        version.facts["features"] = self.contract.blocks

    def refit(self, forms: DataFrame) -> Preprocessor:
        """Return a copy with the median and label codes refitted on ``forms``.

        A category may then map to a different code than the one the model was trained on.
        """
        return replace(self, encoding=self.encoding.refit(forms))

    def prepare(
        self,
        forms: DataFrame,
        history: HistoryFeatures,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Return the applicant id, ``passthrough_cols`` and features for forms with one row per applicant.

        An applicant's missing history stays null. Features absent from the input altogether
        default to 0, and all other non-feature columns are dropped.
        """
        return self._assembled(
            self._joined(
                self.encoding.apply(forms, [APPLICANT_ID, *passthrough_cols]), history
            ),
            passthrough_cols,
        )

    def prepare_repeated(
        self,
        forms: DataFrame,
        history: HistoryFeatures,
        passthrough_cols: Sequence[str] = (),
    ) -> DataFrame:
        """Like :meth:`prepare`, but ``forms`` may contain duplicate applicant ids."""
        history_df = self._joined(forms.select(APPLICANT_ID).distinct(), history)
        return self._assembled(
            salted_left_join(
                self.encoding.apply(forms, [APPLICANT_ID, *passthrough_cols]),
                history_df,
                APPLICANT_ID,
            ),
            passthrough_cols,
        )

    @property
    def _history_features(self) -> dict[str, list[str]]:
        return {
            block: names
            for block, names in self.contract.blocks.items()
            if block != APPLICATION_BLOCK
        }

    def _joined(self, applicants_df: DataFrame, history: HistoryFeatures) -> DataFrame:
        """Left-join each block as one array column. Hundreds of columns would be too wide for code generation.

        The hint forces a sort-merge join. Spark estimates an array's size as that of a single element, so it
        would otherwise broadcast blocks of several hundred megabytes.
        """
        for block, names in self._history_features.items():
            summary = history.blocks[block]
            block_df = summary.rows.select(
                APPLICANT_ID, summary.values(names).alias(f"#{block}")
            )
            applicants_df = applicants_df.join(
                block_df.hint("merge"), APPLICANT_ID, "left"
            )
        return applicants_df

    def _assembled(self, df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
        block_arrays = (
            coalesce(f"#{block}", array_literal([None] * len(names), "double"))
            for block, names in self._history_features.items()
        )
        return df.select(
            APPLICANT_ID,
            *passthrough_cols,
            concat(FEATURES_COL, *block_arrays).alias(FEATURES_COL),
        )
