"""Program-agnostic DataFrame operators for enrollments, events and values."""
