"""Structured Streaming jobs that keep tables up to date from the change log, events and uploads."""

from ordermill.streaming.activity import PhotoSessions, ShipmentDelays
from ordermill.streaming.changes import CurrentOrders, OrderVersions
from ordermill.streaming.events import DailyEvents, OrderIntake, StagedEvents
from ordermill.streaming.health import FeedHealth
from ordermill.streaming.uploads import CustomerRefresh, UploadedOrders

JOBS = {
    job.name: job
    for job in (
        CurrentOrders,
        OrderVersions,
        StagedEvents,
        DailyEvents,
        OrderIntake,
        ShipmentDelays,
        PhotoSessions,
        FeedHealth,
        UploadedOrders,
        CustomerRefresh,
    )
}
