"""Readers: input tables, reader choice by source name, partner files."""
