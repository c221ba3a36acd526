"""Runtime utilities shared by all jobs: sessions, scratch storage, file access and concurrency."""
