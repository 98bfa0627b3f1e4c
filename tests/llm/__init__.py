"""Tests for the corpus operators. All texts, chats and addresses are synthetic."""
