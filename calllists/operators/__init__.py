"""DataFrame -> DataFrame building blocks of the mailing jobs and their reports."""
