"""Reports on students: their courses, payments and activity."""
