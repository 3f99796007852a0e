"""Log entry schema: message types, their fields, and enums.

Vendor-specific gateway fields and codes are not defined here. The decoder still preserves their values, and
``EntrySchema.extended`` can add columns and names for them.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

# Field definitions for each message as "name type", in schema order. "[type]" marks a repeated field, and "?type"
# marks a oneof field. At most one oneof field may be set per message.
MESSAGES = {
    "Entry": "time_usec int64, proto_content Content",
    "Content": """
        service_name string, operations [Operation], backend_type BackendType, status Status,
        check_errors [CheckError], area_under_curve_params [AreaUnderCurveParams], method Method,
        response_quota_metrics [MetricValueSet], quota_errors [QuotaError], project_settings ProjectSettings,
        check_info Check, error_injected bool, security_policy_info SecurityPolicy, service_config_id string,
        rpc_deadline_ms int64, rpc_start_time_ms int64, is_ha_partition bool, credential_mint_info CredentialMint,
        dat_info Dat, request_service_config_id string, location_policy_info LocationPolicy,
        skip_activation_check bool, org_policy_info OrgPolicy, request_source RequestSource,
        request_network_project string, service_config_sequence_number int64,
        partner_service_data_created_time Moment, debug_mask uint32, internal_debug_info string,
        attribute_contexts [AttributeContext], resources [Resource], has_producer_access bool, p4sa_info P4sa""",
    "Operation": """
        operation_id string, operation_name string, consumer_project_id string, start_time Moment, end_time Moment,
        log_entries [LogEntry], metric_value_sets [MetricValueSet], client_uid string, high_value bool,
        service_agent string, platform string, labels [Label], user_labels [Label], quota_mode QuotaMode,
        backend_protocol string, quota_type QuotaType, quota_backend QuotaBackend, consumer_project_number int64,
        resources [OperationResource], quota_hierarchy_mask uint32, consumer_type ConsumerType,
        input_consumer_id string, consumer_number int64, trace_spans [TraceSpan], report_sender_id string""",
    "OperationResource": "resource_container string, resource_name string, resource_location string",
    "LogEntry": """
        log_time Moment, payload_size int32, log_name string, severity Severity, labels [Label],
        payload_type string""",
    "MetricValueSet": "metric_name string, metric_values [MetricValue], metric_kind MetricKind, metric_unit string",
    "MetricValue": """
        start_time Moment, end_time Moment, bool_value ?bool, int64_value ?int64, double_value ?double,
        string_value_length ?int32, has_distribution_value ?bool, money_value ?Money,
        distribution_metric_value ?Distribution, labels [Label]""",
    "Money": "currency_code string, units int64, nanos int32",
    "Moment": "seconds int64, nanos int32",
    "Status": "code int32, message string",
    "CheckError": "code CheckCode, detail string, status Status",
    "QuotaError": "code QuotaCode, subject string, description string",
    "AreaUnderCurveParams": "snapshot_metric string, change_metric string, generated_metric string",
    "Label": "key string, value string",
    "ProjectProperty": "name string, values [string]",
    "ProjectContext": "project_number uint64, project_id string, properties [ProjectProperty], read_time timestamp",
    "VisibilityContext": "labels [string], read_time timestamp",
    "ProjectSettings": "project_properties ProjectContext, visibility VisibilityContext",
    "Check": "unused_arguments [string]",
    "CredentialMint": """
        mint_sa_attributes ServiceIdentity, credential_origin_sa_attributes [ServiceIdentity],
        target_sa_attributes ServiceIdentity, mismatched_primary_user_id string,
        mismatched_primary_user_email string""",
    "Dat": "delegation_sa_attributes [ServiceIdentity], target_sa_attributes ServiceIdentity",
    "ServiceIdentity": "service_account_container string, owner_project_number int64",
    "SecurityPolicy": """
        dry_run_policy_violation bool, resource_containers [SecurityContainer], network_container SecurityContainer,
        security_policy_matched bool, service_account_container SecurityContainer, violation_reason int32,
        mismatch int32, security_verification_additional_info int32, dark_launch_violation_reason int32,
        unique_id string""",
    "SecurityContainer": """
        ancestry [string], access_zones [string], mapped_from_tenant_project bool, restricted bool, mismatch int32,
        tenant_project_owner_service string""",
    "LocationPolicy": "dry_run_policy_violation bool",
    "OrgPolicy": "resource_container [string], code StatusCode, check_retried [bool]",
    "TraceSpan": "name string, start_time Moment, end_time Moment, code int32, span_kind SpanKind",
    "AttributeContext": "origin Peer, request Request, resource ContextResource, api Api",
    "Peer": "ip string",
    "Request": "id string, method string, headers [Label], path string, host string, time timestamp, reason string",
    "ContextResource": "name string",
    "Api": "operation string",
    "Resource": "name string, type string, permission string",
    "Distribution": """
        count int64, mean double, minimum double, maximum double, sum_of_squared_deviation double,
        bucket_counts [int64], linear_buckets ?LinearBuckets, exponential_buckets ?ExponentialBuckets,
        explicit_buckets ?ExplicitBuckets""",
    "LinearBuckets": "num_finite_buckets int32, width double, offset double",
    "ExponentialBuckets": "num_finite_buckets int32, growth_factor double, scale double",
    "ExplicitBuckets": "bounds [double]",
    "P4sa": "p4sa_authz_status P4saStatus, owner_project_number int64, consumer_project string",
}

# Number-to-name mappings for each enum. Gateway-specific codes come from the gateway's code_names table.
ENUMS = {
    "BackendType": {
        0: "UNKNOWN_TYPE",
        1: "LOGGING_PRODUCER",
        2: "LOGGING_CONSUMER",
        3: "MONITORING_PRODUCER",
        4: "MONITORING_CONSUMER",
        5: "BILLING",
        6: "ABUSE_SIGNAL",
        7: "QUOTA",
        9: "BILLING_LOGGER",
        10: "ANALYTICS",
        11: "NOTIFICATIONS",
        12: "SECURITY_POLICY",
        13: "PROJECT_STATUS",
        14: "LOCATION_POLICY",
        15: "ORG_POLICY",
        16: "CLOUD_TRACE_CONSUMER",
        17: "MONITORING_V2",
    },
    "Method": {
        0: "UNKNOWN_METHOD",
        1: "CHECK",
        2: "REPORT",
        3: "ALLOCATE_QUOTA",
        4: "RELEASE_QUOTA",
        5: "START_RECONCILIATION",
        6: "END_RECONCILIATION",
        7: "V2_CHECK",
        8: "V2_REPORT",
    },
    "RequestSource": {
        0: "UNSPECIFIED",
        1: "UNRESTRICTED_VPC_NETWORK",
        2: "RESTRICTED_VPC_NETWORK",
    },
    "QuotaMode": {
        0: "UNSPECIFIED",
        1: "NORMAL",
        2: "BEST_EFFORT",
        3: "CHECK_ONLY",
        4: "QUERY_ONLY",
        5: "ADJUST_ONLY",
    },
    "QuotaType": {0: "UNSPECIFIED_TYPE", 1: "ALLOCATION", 2: "RATE"},
    "QuotaBackend": {
        0: "UNSPECIFIED_BACKEND",
        1: "PRECISE_QUOTA_SERVER",
        2: "QUOTA_SERVER",
    },
    "ConsumerType": {
        0: "UNSPECIFIED_CONSUMER_TYPE",
        1: "PROJECT",
        2: "FOLDER",
        3: "ORGANIZATION",
        4: "SERVICE_SPECIFIC",
    },
    "Severity": {
        0: "DEFAULT",
        100: "DEBUG",
        200: "INFO",
        300: "NOTICE",
        400: "WARNING",
        500: "ERROR",
        600: "CRITICAL",
        700: "ALERT",
        800: "EMERGENCY",
    },
    "MetricKind": {
        0: "METRIC_KIND_UNSPECIFIED",
        1: "GAUGE",
        2: "DELTA",
        3: "CUMULATIVE",
    },
    "SpanKind": {
        0: "SPAN_KIND_UNSPECIFIED",
        1: "INTERNAL",
        2: "SERVER",
        3: "CLIENT",
        4: "PRODUCER",
        5: "CONSUMER",
    },
    "P4saStatus": {
        0: "P4SA_STATUS_UNKNOWN",
        1: "P4SA_ACCESS_AUTHORIZED",
        2: "UNABLE_TO_OBTAIN_P4SA_INFO",
        3: "NON_PRODUCTION_P4SA_ACCOUNT",
        4: "P4SA_OWNER_PROJECT_MISMATCH",
        5: "P4SA_CONSUMER_PROJECT_MISMATCH",
        6: "INVALID_P4SA_CONSUMER_FORMAT",
    },
    "CheckCode": {0: "UNSPECIFIED"},
    "QuotaCode": {
        0: "UNSPECIFIED",
        8: "RESOURCE_EXHAUSTED",
        11: "OUT_OF_RANGE",
        105: "API_KEY_INVALID",
        107: "BILLING_NOT_ACTIVE",
        108: "PROJECT_DELETED",
        112: "API_KEY_EXPIRED",
        300: "PROJECT_STATUS_UNAVAILABLE",
        301: "SERVICE_STATUS_UNAVAILABLE",
        302: "BILLING_STATUS_UNAVAILABLE",
        303: "QUOTA_SYSTEM_UNAVAILABLE",
    },
    "StatusCode": {0: "OK"},
}

# Maps the log format's scalar types to Spark SQL types.
SCALAR_TYPES = {
    "string": "string",
    "bool": "boolean",
    "double": "double",
    "timestamp": "timestamp",
    "int32": "int",
    "int64": "bigint",
    "uint32": "bigint",
    "uint64": "decimal(20, 0)",
}

_FIELD_PATTERN = re.compile(r"\s*([a-z][a-z0-9_]*)\s+(\[\w+\]|\??\w+)\s*", re.ASCII)
_CODE_FAMILIES = {"check": "CheckCode", "quota": "QuotaCode", "status": "StatusCode"}
_MAX_CODE_NAMES = 10_000


class Field(NamedTuple):
    """A message field. ``kind`` is the name of a scalar, enum or message type."""

    name: str
    kind: str
    repeated: bool = False
    alternative: bool = False


@dataclass(frozen=True)
class EntrySchema:
    """Type definitions in the format of ``MESSAGES`` and ``ENUMS``. Each line is an "Entry" wrapping a "Content"."""

    messages: Mapping[str, str]
    enums: Mapping[str, Mapping[int, str]]

    def __post_init__(self) -> None:
        object.__setattr__(
            self, "messages", {"Entry": MESSAGES["Entry"], **self.messages}
        )
        field_types = {
            field.kind for message in self.messages for field in self.fields(message)
        }
        if unknown_types := field_types - {*self.messages, *self.enums, *SCALAR_TYPES}:
            raise ValueError(f"unknown types: {', '.join(sorted(unknown_types))}")
        self._refuse_cycles(("Entry",))

    def fields(self, message: str) -> list[Field]:
        """Return the fields of a message in schema order."""
        matches = [
            _FIELD_PATTERN.fullmatch(field)
            for field in self.messages[message].split(",")
        ]
        if not all(matches) or len({match[1] for match in matches}) < len(matches):
            raise ValueError(
                f"the fields of {message} must be written 'name type, name type', each name once"
            )
        pairs = (match.groups() for match in matches)
        return [
            Field(name, kind.strip("[]?"), kind.startswith("["), kind.startswith("?"))
            for name, kind in pairs
        ]

    def sql_type(self, type_name: str, repeated: bool = False) -> str:
        """Return the Spark SQL type for a scalar, enum or message type, as an array if ``repeated``."""
        if repeated:
            return f"array<{self.sql_type(type_name)}>"
        if type_name not in self.messages:
            return SCALAR_TYPES.get(type_name, "string")
        fields = (
            f"`{field.name}`: {self.sql_type(field.kind, field.repeated)}"
            for field in self.fields(type_name)
        )
        return f"struct<{', '.join(fields)}>"

    def extended(
        self,
        messages: Mapping[str, str] | None = None,
        enums: Mapping[str, Mapping] | None = None,
    ) -> Self:
        """Return a copy with the given messages and enums added or extended. Enum numbers may be strings."""
        all_messages = dict(self.messages)
        all_enums = dict(self.enums)
        for name, fields in (messages or {}).items():
            all_messages[name] = (
                f"{all_messages[name]}, {fields}" if name in all_messages else fields
            )
        for name, values in (enums or {}).items():
            all_enums[name] = {
                **all_enums.get(name, {}),
                **{int(number): label for number, label in values.items()},
            }
        return replace(self, messages=all_messages, enums=all_enums)

    def with_code_names(self, code_names_df: DataFrame) -> Self:
        """Return a copy extended with the status and error codes from a ``code_names`` table."""
        rows = code_names_df.select("code_family", "code_number", "code_name").take(
            _MAX_CODE_NAMES + 1
        )
        if len(rows) > _MAX_CODE_NAMES:
            raise ValueError(
                f"more than {_MAX_CODE_NAMES} code names are too many for an enumeration"
            )
        enums = {
            enum: {
                number: name
                for code_family, number, name in rows
                if code_family == family
            }
            for family, enum in _CODE_FAMILIES.items()
        }
        return self.extended(enums=enums)

    def _refuse_cycles(self, path: tuple[str, ...]) -> None:
        for nested_type in {
            field.kind for field in self.fields(path[-1])
        } & self.messages.keys():
            if nested_type in path:
                raise ValueError(
                    f"{nested_type} contains itself, which no table can hold"
                )
            self._refuse_cycles((*path, nested_type))


STANDARD_SCHEMA = EntrySchema(MESSAGES, ENUMS)
