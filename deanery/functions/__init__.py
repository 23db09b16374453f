"""Column expressions shared by the jobs: grades, names, emails, statuses, schedules."""
