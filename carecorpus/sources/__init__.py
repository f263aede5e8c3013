"""Readers and writers. Every reader declares an explicit schema to avoid schema inference."""
