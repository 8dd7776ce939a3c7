"""Schema definitions for the site's data feeds.

Field names and types match the payloads sent by the site's exports and trackers.
"""

from studylake.operators.records import DeclaredSchema


def _build_catalog_schema(entity: str) -> DeclaredSchema:
    return DeclaredSchema(
        {"Id": "integer", "Name": "string"},
        stored_names={"Id": f"{entity}_id", "Name": f"{entity}_name"},
    )


UNIVERSITIES = _build_catalog_schema("university")
COURSES = _build_catalog_schema("course")
SUBJECTS = _build_catalog_schema("subject")

STUDENTS = DeclaredSchema(
    {
        "Id": "string",
        "RegisteredDate": "timestamp",
        "State": "string",
        "City": "string",
        "UniversityId": "string",
        "CourseId": "string",
        "SignupSource": "string",
    },
    date_column="RegisteredDate",
    stored_names={
        "Id": "student_id",
        "RegisteredDate": "registered_date",
        "State": "state_name",
        "City": "city_name",
        "UniversityId": "university_id",
        "CourseId": "course_id",
        "SignupSource": "signup_source",
    },
)

SUBSCRIPTIONS = DeclaredSchema(
    {"StudentId": "string", "PaymentDate": "timestamp", "PlanType": "string"},
    date_column="PaymentDate",
    stored_names={
        "StudentId": "student_id",
        "PaymentDate": "payment_date",
        "PlanType": "plan_type",
    },
)

SESSIONS = DeclaredSchema(
    {"StudentId": "string", "SessionStartTime": "timestamp", "StudentClient": "string"},
    date_column="SessionStartTime",
    stored_names={
        "StudentId": "student_id",
        "SessionStartTime": "started_at",
        "StudentClient": "client",
    },
)

FOLLOWS = DeclaredSchema(
    {"StudentId": "string", "SubjectId": "integer", "FollowDate": "timestamp"},
    date_column="FollowDate",
    stored_names={
        "StudentId": "student_id",
        "SubjectId": "subject_id",
        "FollowDate": "followed_at",
    },
)

# The click tracker's 35 fields.
CLICKS = DeclaredSchema(
    {
        "Last Accessed Url": "string",
        "Page Category": "string",
        "Page Category 1": "string",
        "Page Category 2": "string",
        "Page Category 3": "string",
        "Page Name": "string",
        "at": "timestamp",
        "browser": "string",
        "carrier": "string",
        "city_name": "string",
        "clv_total": "integer",
        "country": "string",
        "custom_1": "string",
        "custom_2": "string",
        "custom_3": "string",
        "custom_4": "string",
        "device_new": "boolean",
        "first-accessed-page": "string",
        "install_uuid": "string",
        "language": "string",
        "library_ver": "string",
        "marketing_campaign": "string",
        "marketing_medium": "string",
        "marketing_source": "string",
        "model": "string",
        "name": "string",
        "nth": "integer",
        "os_ver": "string",
        "platform": "string",
        "region": "string",
        "session_uuid": "string",
        "studentId_clientType": "string",
        "type": "string",
        "user_type": "string",
        "uuid": "string",
    },
    date_column="at",
    stored_names={
        "Last Accessed Url": "last_accessed_url",
        "Page Category": "page_category",
        "Page Category 1": "page_category_1",
        "Page Category 2": "page_category_2",
        "Page Category 3": "page_category_3",
        "Page Name": "page_name",
        "at": "event_at",
        "first-accessed-page": "first_accessed_page",
        "language": "lang",
        "model": "device_model",
        "name": "event_name",
        "region": "region_name",
        "studentId_clientType": "user_key",
        "type": "event_type",
        "uuid": "event_uuid",
    },
)

# Nightly export schemas, keyed by the database table that each export overwrites.
CATALOG_EXPORTS = {
    "universities": UNIVERSITIES,
    "courses": COURSES,
    "subjects": SUBJECTS,
}
ACCOUNT_EXPORTS = {"students": STUDENTS, "subscriptions": SUBSCRIPTIONS}
EXPORTS = {**CATALOG_EXPORTS, **ACCOUNT_EXPORTS}

ALL_FEEDS = {**EXPORTS, "clicks": CLICKS, "sessions": SESSIONS, "follows": FOLLOWS}
