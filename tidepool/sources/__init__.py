"""Readers and writers: schema-checked tables, stored web pages, stores."""
