"""Column helpers: pure expressions that stay inside whole-stage codegen."""

from calllists.functions.aging import aging_bucket, days_overdue
from calllists.functions.documents import digits_key, strip_key
from calllists.functions.files import mailing_base_name, sanitize_file_name
from calllists.functions.phones import (
    clean_phone,
    compose_phone,
    is_usable_phone,
    is_usable_phone_strict,
    phone_class,
    phone_class_strict,
)

__all__ = [
    "aging_bucket",
    "clean_phone",
    "compose_phone",
    "days_overdue",
    "digits_key",
    "is_usable_phone",
    "is_usable_phone_strict",
    "mailing_base_name",
    "phone_class",
    "phone_class_strict",
    "sanitize_file_name",
    "strip_key",
]
