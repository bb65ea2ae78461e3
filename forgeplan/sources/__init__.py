"""Readers: typed table snapshots, delimited exports, file trees and the documentation store."""
