"""Readers and writers: the mail-file table, stop lists, result folders."""
