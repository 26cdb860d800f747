"""Jobs for assembly data: members, sessions, and committee votes and attendance."""
