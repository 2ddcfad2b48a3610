"""Topic and routing configuration for the request service."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from syncline.defaults import TOPIC_PARTITIONS


@dataclass(frozen=True)
class Route:
    """Routing rule for one module. A module without a route uses its own name throughout."""

    module: str
    table_name: str
    write_name: str
    create_op: str
    is_ticket: bool = False


# The ticketing modules: events, season passes, and the two order types that share the ticket table.
DEFAULT_ROUTES = (
    Route(
        "cbManifestazioni",
        "cbManifestazioni",
        "cbManifestazioni",
        "createManifestation",
    ),
    Route("cbAbbonamenti", "cbAbbonamenti", "cbAbbonamenti", "createAbbonamento"),
    Route("orderTickets", "cbElencoTitoli", "Ticket", "createTitoli", is_ticket=True),
    Route(
        "orderAbbonamenti",
        "cbElencoTitoli",
        "Abbonamento",
        "createTitoli",
        is_ticket=True,
    ),
)


@dataclass(frozen=True)
class Routing:
    """The four request topics, the three reply topics, and the per-module routes."""

    get_topic: str = "get_topic"
    save_topic: str = "save_topic"
    signed_topic: str = "signed_topic"
    update_topic: str = "update_topic"
    notify_topic: str = "notify_topic"
    error_topic: str = "error_topic"
    ticket_topic: str = "ticket_access_information"
    reply_partitions: int = TOPIC_PARTITIONS
    routes: Sequence[Route] = DEFAULT_ROUTES

    def __post_init__(self) -> None:
        if len({route.module for route in self.routes}) < len(self.routes):
            raise ValueError("a module has more than one route")
        if len(set(self.request_topics)) < len(self.request_topics):
            raise ValueError("the four request topics must differ")

    @classmethod
    def from_dict(cls, settings: Mapping) -> "Routing":
        """Build a routing configuration from parsed JSON, using defaults for missing keys."""
        routes = (
            tuple(Route(**route) for route in settings["routes"])
            if "routes" in settings
            else DEFAULT_ROUTES
        )
        return cls(**{**settings, "routes": routes})

    @property
    def create_topics(self) -> tuple[str, ...]:
        return self.save_topic, self.signed_topic

    @property
    def write_topics(self) -> tuple[str, ...]:
        return *self.create_topics, self.update_topic

    @property
    def request_topics(self) -> tuple[str, ...]:
        return self.get_topic, *self.write_topics

    @property
    def ticket_modules(self) -> list[str]:
        return [route.module for route in self.routes if route.is_ticket]


DEFAULT_ROUTING = Routing()
